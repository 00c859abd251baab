"""Logistic regression classifiers that predict quality labels, such as junk or toxic, from text alone."""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylens.llm import batches
from staylens.llm.arrays import lengths_to_offsets, sequence_ids, run_start_mask, sums
from staylens.llm.batches import Columns
from staylens.llm.words import ALPHANUMERIC_LOWER, Words
from staylens.ml.preparation import sparse_features
from staylens.runtime import run_in_parallel, materialize

# A *term* is a whole word or a stem (a prefix of this many bytes). Stems also cover word forms unseen in training.
STEM_BYTES = range(3, 8)
# To be a marker for a label, a term needs at least this many positive examples and at least this z-score.
MIN_MARKER_TEXTS = 3
MIN_MARKER_SCORE = 5.0
MARKERS_PER_LABEL = 2000
FIT_ROWS_PER_TASK = 25_000
# Marker features are the square root of the relative term frequency. Padding the word count keeps a single word from
# dominating a very short text.
PADDING_WORDS = 50
# Regularization penalizes all weights equally, so features are scaled to make one marker in a page of text about 1.
SHAPE_SCALE, MARKER_SCALE = 10.0, 20.0

_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-?",
    "!#$%&*+/<=>@[\\]^_`{|}~",
    "\n",
    " \t",
)
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES)
            if chr(byte) in chars
        ),
        len(_CHARACTER_CLASSES),
    )
    for byte in range(256)
)
NUM_SHAPE_FEATURES = len(_CHARACTER_CLASSES) + 6


@dataclass(frozen=True)
class TextClassifier:
    """Multi-label classifier with a per-label intercept and weights for the shape features and ``markers`` terms."""

    markers: np.ndarray
    models: Mapping[str, tuple[float, np.ndarray]]

    @classmethod
    def fit(cls, examples: DataFrame, labels: Sequence[str]) -> "TextClassifier":
        """Fit on ``text`` and one boolean column per label (null if unlabeled). Reads ``examples`` several times.

        L1 regularization zeroes out markers that are redundant with other features. A label with only one class, or
        with no labeled examples, is never predicted.
        """
        examples = examples.select(*labels, F.col("text").cast("binary"))
        stats = examples.agg(
            *(F.array(F.count_if(label), F.count(label)) for label in labels)
        ).first()
        counts = {
            label: (positives, total)
            for label, (positives, total) in zip(labels, stats)
            if 0 < positives < total
        }
        markers = _find_markers(
            examples,
            {label: positives / total for label, (positives, total) in counts.items()},
        )
        models = dict.fromkeys(
            labels, (-np.inf, np.zeros(NUM_SHAPE_FEATURES + len(markers)))
        )
        if counts:
            num_partitions = (
                1 + max(total for _, total in counts.values()) // FIT_ROWS_PER_TASK
            )
            vectors = materialize(
                _vectorize(examples, markers).repartition(num_partitions)
            )
            fit_jobs = [
                partial(_fit_binary_classifier, vectors, label, total)
                for label, (_, total) in counts.items()
            ]
            models.update(zip(counts, run_in_parallel(examples.sparkSession, fit_jobs)))
        return cls(markers, models)

    def score(self, df: DataFrame) -> DataFrame:
        """Replace the ``text`` column with ``n_words`` and one probability column per label."""
        passthrough = df.drop("text").schema
        schema = StructType(list(passthrough)).add("n_words", "long")
        for label in self.models:
            schema.add(label, "double")
        return batches.map_slices(
            df.select(*passthrough.names, F.col("text").cast("binary")),
            self._score_slice,
            schema,
        )

    def _score_slice(self, batch: pa.RecordBatch) -> Columns:
        word_counts, text_idx, feature_idx, values = _extract_features(
            batch["text"].to_pylist(), self.markers
        )
        margins = [
            bias + np.bincount(text_idx, weights[feature_idx] * values, len(batch))
            for bias, weights in self.models.values()
        ]
        return (
            *batch.columns[:-1],
            word_counts,
            *(np.exp(-np.logaddexp(0, -margin)) for margin in margins),
        )


def _extract_features(
    texts: list[bytes | None], markers: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return word counts, then the shape and marker features as sparse (text index, feature index, value) arrays."""
    words = Words(texts, ALPHANUMERIC_LOWER)
    term_counts = list(words.term_counts(STEM_BYTES))
    shape_features = _extract_shape_features(
        texts,
        words,
        distinct_words=np.bincount(term_counts[0][0], minlength=len(texts)),
    )
    entries = [
        (
            *np.indices(shape_features.shape).reshape(2, -1),
            SHAPE_SCALE * shape_features.ravel(),
        )
    ]
    for text_idx, terms, counts in term_counts:
        marker_idx = np.searchsorted(markers, terms)
        matched = np.flatnonzero(np.append(markers, np.uint64(0))[marker_idx] == terms)
        term_freqs = counts[matched] / (words.counts[text_idx[matched]] + PADDING_WORDS)
        entries.append(
            (
                text_idx[matched],
                NUM_SHAPE_FEATURES + marker_idx[matched],
                MARKER_SCALE * np.sqrt(term_freqs),
            )
        )
    return words.counts, *map(np.concatenate, zip(*entries))


def _extract_shape_features(
    texts: list[bytes | None], words: Words, distinct_words: np.ndarray
) -> np.ndarray:
    """Return the square roots of each text's character-class and word-level ratios, plus its log word count."""
    classes = (
        np.frombuffer((text or b"").translate(_CLASS_OF_BYTE), np.uint8)
        for text in texts
    )
    class_counts = np.array(
        [
            np.bincount(class_ids, minlength=len(_CHARACTER_CLASSES) + 1)
            for class_ids in classes
        ]
    )
    lengths = words.stops - words.starts
    repeats_previous = ~run_start_mask(words.hashes, sequence_ids(words.counts))
    word_stats = [
        sums(mask, words.bounds)
        for mask in (lengths <= 3, lengths > 20, repeats_previous)
    ]
    word_stats += [
        distinct_words,
        np.maximum(words.counts - 2 - np.diff(words.shingle_sets(3)[1]), 0),
    ]
    return np.column_stack(
        [
            np.sqrt(
                class_counts[:, :-1]
                / np.maximum(class_counts.sum(axis=1, keepdims=True), 1)
            ),
            np.sqrt(np.array(word_stats) / np.maximum(words.counts, 1)).T,
            np.log1p(words.counts) / 10,
        ]
    )


def _find_markers(examples: DataFrame, base_rates: Mapping[str, float]) -> np.ndarray:
    """Return a sorted array of the terms most strongly associated with each label, relative to its base rate."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> Columns:
        term_counts = Words(batch["text"].to_pylist(), ALPHANUMERIC_LOWER).term_counts(
            STEM_BYTES
        )
        text_idx, terms, _ = map(np.concatenate, zip(*term_counts))
        labeled = pa.table(batch.select(list(base_rates)).take(text_idx)).append_column(
            "term", [terms.view(np.int64)]
        )
        doc_freqs = labeled.group_by(labeled.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        return [
            doc_freqs[name].combine_chunks()
            for name in (*base_rates, "term", "count_all")
        ]

    if not base_rates:
        return np.zeros(0, np.uint64)
    schema = f"{examples.select(*base_rates).schema.toDDL()}, term long, texts long"
    score_cols = []
    for label, rate in base_rates.items():
        positives, total = (
            F.sum(F.when(cond, F.col("texts")))
            for cond in (F.col(label), F.isnotnull(label))
        )
        z_score = (positives - total * rate) / F.sqrt(total * rate * (1 - rate))
        score_cols.append(F.when(positives >= MIN_MARKER_TEXTS, z_score).alias(label))
    scored = (
        batches.map_slices(examples, count_doc_frequencies, schema)
        .groupBy("term")
        .agg(*score_cols)
    )
    scored = materialize(
        scored.filter(F.greatest(*base_rates, F.lit(0.0)) >= MIN_MARKER_SCORE)
    )
    ranked = (
        scored.filter(F.col(label) >= MIN_MARKER_SCORE).orderBy(F.desc(label), "term")
        for label in base_rates
    )
    top_terms = {row.term for terms in ranked for row in terms.take(MARKERS_PER_LABEL)}
    return np.sort(np.array(list(top_terms), np.int64).view(np.uint64))


def _vectorize(examples: DataFrame, markers: np.ndarray) -> DataFrame:
    def featurize(batch: pa.RecordBatch) -> Columns:
        _, text_idx, feature_idx, values = _extract_features(
            batch["text"].to_pylist(), markers
        )
        order = np.lexsort((feature_idx, text_idx))
        offsets = lengths_to_offsets(np.bincount(text_idx))
        return *batch.columns[:-1], *(
            pa.ListArray.from_arrays(offsets, column[order])
            for column in (feature_idx, values)
        )

    label_schema = examples.drop("text").schema
    featurized = batches.map_slices(
        examples,
        featurize,
        f"{label_schema.toDDL()}, indices array<long>, values array<double>",
    )
    features = sparse_features(
        F.col("indices"), F.col("values"), NUM_SHAPE_FEATURES + len(markers)
    )
    return featurized.select(*label_schema.names, features)


def _fit_binary_classifier(
    vectors: DataFrame, fault: str, known: int
) -> tuple[float, np.ndarray]:
    labeled = vectors.select(
        "features", F.col(fault).cast("double").alias("label")
    ).filter("label IS NOT NULL")
    estimator = LogisticRegression(
        regParam=1 / known,
        elasticNetParam=1.0,
        standardization=False,
        maxIter=60,
        tol=1e-4,
    )
    model = estimator.fit(labeled)
    return model.intercept, model.coefficients.toArray()
