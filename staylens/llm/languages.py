"""Language identification with span-level labels for mixed-language text.

A word's script determines its candidate languages, which are scored using character n-grams. The Viterbi algorithm
then finds the best sequence of languages, applying a penalty for every switch so that a name or a loan word does not
split a sentence.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm import batches
from staylens.llm.arrays import lengths_to_offsets, sequence_ids, concat_ranges
from staylens.llm.batches import Columns
from staylens.llm.scripts import MAX_NGRAM_LENGTH, SCRIPT_COUNT, Letters

UNDETERMINED = "und"
# A model has at most 2**MODEL_BITS weights: beyond 32 languages, each gets fewer than 2**GRAM_BITS buckets.
GRAM_BITS, MODEL_BITS = 18, 23
# The minimum fraction of a language's letters that must be in a script for the language to count as using it.
MIN_SCRIPT_FRACTION = 0.02
# The per-letter penalty for a script the language does not use; large enough to outweigh any n-gram score.
FOREIGN_LETTER_COST = 20.0
# The smoothing weight of the n-gram distribution pooled over all languages, so that unseen n-grams favour none.
POOLED_WEIGHT = 0.05

_RESULT_SCHEMA = "doc_id long, lang_pred string, score double, spans array<struct<start: int, stop: int, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """N-gram bucket log probabilities and scripts for each of ``languages``, ordered by descending frequency."""

    languages: Sequence[str]
    weights: np.ndarray
    is_written_in: np.ndarray

    @classmethod
    def fit(cls, examples: DataFrame) -> "LanguageModel":
        """Fit a model on the n-gram and script counts of each row's full ``text``, skipping rows with a null ``lang``."""
        examples = examples.filter("lang IS NOT NULL").select(
            "lang", F.col("text").cast("binary")
        )
        languages = [
            row.lang
            for row in examples.groupBy("lang")
            .count()
            .orderBy(F.desc("count"), "lang")
            .collect()
        ]
        bits = max(min(GRAM_BITS, MODEL_BITS - (len(languages) - 1).bit_length()), 1)
        partial_counts = batches.map_partitions(
            examples,
            partial(_count_ngrams_and_scripts, languages=languages, bits=bits),
            "language int, cell int, letters long",
        )
        totals = (
            partial_counts.groupBy("language", "cell")
            .agg(F.sum("letters").alias("letters"))
            .toArrow()
        )
        counts = np.zeros((len(languages), 2**bits + SCRIPT_COUNT))
        counts[totals["language"].to_numpy(), totals["cell"].to_numpy()] = totals[
            "letters"
        ].to_numpy()
        parts = np.hsplit(counts, [2**bits])
        ngram_probs, script_fractions = (
            part / np.maximum(part.sum(axis=1, keepdims=True), 1) for part in parts
        )
        pooled_probs = (ngram_probs.sum(axis=0) + 2.0**-bits) / (len(languages) + 1)
        weights = (
            np.log((1 - POOLED_WEIGHT) * ngram_probs + POOLED_WEIGHT * pooled_probs)
            / MAX_NGRAM_LENGTH
        )
        return cls(
            languages,
            weights.astype(np.float32),
            script_fractions >= MIN_SCRIPT_FRACTION,
        )

    def identify(self, docs: DataFrame, switch_penalty: float = 12.0) -> DataFrame:
        """Predict the language of each row of ``docs`` from its ``text``. Requires no shuffle and supports streaming.

        The result has ``doc_id``; ``spans``, 0-based, half-open character ranges with their ``lang``; ``lang_pred``,
        the language with the most letters, with ties broken by training frequency; and ``score``, its fraction of the
        letters times its probability on them. Words in a script that no language uses score equally for all languages.

        Null text, text without letters, and any text given to an empty model return 'und', score 0 and no spans. Texts
        are never truncated. Every input row produces an output row, including duplicates and rows with a null id; other
        columns are ignored.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        # The score matrix has an entry per language and word, so use smaller slices when there are many languages.
        slice_bytes = 8 * batches.SLICE_BYTES // max(len(self.languages), 8)

        def label_batch(batch: pa.RecordBatch) -> Columns:
            text_slices = (
                texts.to_pylist()
                for texts in batches.iter_slices(batch["text"], slice_bytes)
            )
            return batch["doc_id"], *zip(
                *(
                    result
                    for texts in text_slices
                    for result in broadcast_model.value.label(texts, switch_penalty)
                )
            )

        texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
        return batches.map_slices(texts, label_batch, _RESULT_SCHEMA)

    def label(
        self, texts: Sequence[bytes | None], switch_penalty: float
    ) -> Iterator[tuple[str, float, list[tuple]]]:
        """Yield the language, score and spans of each text."""
        if not self.languages:
            yield from [(UNDETERMINED, 0.0, [])] * len(texts)
            return
        letters = Letters(texts)
        scores = self._word_scores(letters)
        for text_idx, path in enumerate(
            viterbi(scores, letters.bounds, switch_penalty)
        ):
            if not letters.has_letter[text_idx]:
                yield UNDETERMINED, 0.0, []
                continue
            letter_counts = np.zeros(len(self.languages))
            spans = []
            for first, stop, lang_idx in path:
                letter_counts[lang_idx] += letters.lengths[first:stop].sum()
                start, last_word_start = (
                    letters.starts[[first, stop - 1]] - letters.offsets[text_idx]
                ).tolist()
                spans.append(
                    (
                        start,
                        last_word_start + int(letters.lengths[stop - 1]),
                        self.languages[lang_idx],
                    )
                )
            pred_idx = letter_counts.argmax()
            log_likelihoods = sum(
                scores[:, first:stop].sum(axis=1, dtype=float)
                for first, stop, state in path
                if state == pred_idx
            )
            odds = np.exp(log_likelihoods - log_likelihoods.max())
            yield self.languages[pred_idx], letter_counts[
                pred_idx
            ] / letter_counts.sum() * odds[pred_idx] / odds.sum(), spans

    def _word_scores(self, letters: Letters) -> np.ndarray:
        """Return word scores with one row per language. Skip n-gram scoring for languages using none of the input's scripts."""
        is_candidate = self.is_written_in[:, letters.scripts]
        scores = np.full(is_candidate.shape, -np.inf, np.float32)
        ngrams = letters.grams(self.weights.shape[1].bit_length() - 1)
        starts = lengths_to_offsets(letters.lengths)[:-1]
        for lang_idx in np.flatnonzero(is_candidate.any(axis=1)):
            lang_scores = np.add.reduceat(
                sum(self.weights[lang_idx].take(buckets) for buckets in ngrams), starts
            )
            np.copyto(scores[lang_idx], lang_scores, where=is_candidate[lang_idx])
        has_candidate = is_candidate.any(axis=0)
        scores -= np.where(has_candidate, scores.max(axis=0), 0)
        return np.maximum(
            scores,
            (-FOREIGN_LETTER_COST * letters.lengths * has_candidate).astype(np.float32),
        )


def viterbi(
    scores: np.ndarray, bounds: np.ndarray, penalty: float
) -> Iterator[list[tuple[int, int, int]]]:
    """Yield each text's best path through ``scores`` (states by words) as runs of (first word, stop, state).

    The forward pass is vectorized across texts, one word per step, so the step count is the longest text's word count.
    """
    word_counts = np.diff(bounds)
    longest_first = np.argsort(-word_counts, kind="stable")
    active_counts = np.searchsorted(
        -word_counts[longest_first], -np.arange(word_counts.max(initial=0))
    )
    step_order = bounds[longest_first][concat_ranges(0, active_counts)] + sequence_ids(
        active_counts
    )
    trellis = scores.take(step_order, axis=1)
    prev_scores = np.zeros((len(scores), len(word_counts)), scores.dtype)
    for start, num_active in zip(
        lengths_to_offsets(active_counts).tolist(), active_counts.tolist()
    ):
        step_scores = trellis[:, start : start + num_active]
        step_scores += prev_scores[:, :num_active]
        step_scores -= np.maximum.reduce(step_scores)
        prev_scores = np.maximum(step_scores, -penalty)
    # Each state's best path score relative to the overall best. Below -penalty, switching into the state scores higher.
    relative_scores = np.empty_like(scores)
    relative_scores[:, step_order] = trellis
    switch_points = [
        np.flatnonzero(state_scores < -penalty) for state_scores in relative_scores
    ]

    for first, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        path = []
        while stop > first:
            state = int(relative_scores[:, stop - 1].argmax())
            num_prior_switches = switch_points[state].searchsorted(stop)
            start = (
                max(int(switch_points[state][num_prior_switches - 1]) + 1, first)
                if num_prior_switches
                else first
            )
            path.append((start, stop, state))
            stop = start
        yield path[::-1]


def _count_ngrams_and_scripts(
    slices: Iterable[pa.RecordBatch], languages: Sequence[str], bits: int
) -> Iterator[Columns]:
    """Yield a partition's letter counts per language and cell; cells index the n-gram buckets, then the scripts."""
    counts: dict[int, np.ndarray] = defaultdict(
        lambda: np.zeros(2**bits + SCRIPT_COUNT, np.int64)
    )
    for examples in slices:
        lang_indices = pc.index_in(
            examples["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        for lang_idx in set(lang_indices.tolist()):
            letters = Letters(
                examples["text"].filter(lang_indices == lang_idx).to_pylist()
            )
            for buckets in letters.grams(bits):
                np.add.at(counts[lang_idx], buckets, 1)
            np.add.at(counts[lang_idx][2**bits :], letters.scripts, letters.lengths)
    for lang_idx, lang_counts in counts.items():
        cells = np.flatnonzero(lang_counts)
        yield np.full(len(cells), lang_idx), cells, lang_counts[cells]
