"""License detection using the Dice coefficient of word bigrams, implemented with built-in Spark functions only.

A passage must share at least ``t * d / (2 - d)`` bigrams with a template of ``t`` bigrams to reach a coefficient of
``d``. Every match therefore contains one of the template's longest bigrams (its anchors), so only the words around
anchors are searched. Candidates are further limited to passages that start and end at a sentence boundary or at the
boundary of a run of template bigrams. Neither optimization introduces false negatives.
"""

import math
import re
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.license_templates import standard_templates
from staylens.operators.skew import MAX_BROADCAST_BYTES
from staylens.runtime import create_local_df

_WORD_SEPARATOR_PATTERN = "[^a-z0-9]+"
# A line break also ends a sentence, so every line, paragraph and text consists of complete sentences.
_SENTENCE_SEPARATOR_PATTERN = r"[.!?]\s|\n"
_EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Detect licenses by matching passages at any position in each document against (license, text) ``templates``.

    Case, punctuation, comment markers and the spelling 'licence' are normalized. A passage matches a template if its
    Dice coefficient is at least ``threshold``. When matches mostly overlap, the highest score wins, with ties broken
    by longest match and then by license name. Returns one row per ``doc_id`` with the ``license`` and ``dice`` score
    of the best match, and a ``licenses`` array of all detected licenses and their scores, best first.

    Truncating a sentence must not hide mismatched words, or 'released under the' would match a license. A passage
    containing a partial sentence is therefore scored as at least the size of the template, and is discarded if it is
    an equally inexact match for two licenses. Passage length in words is capped at twice the maximum number of
    distinct bigrams in a match.

    Null, empty and unmatched texts get an empty ``licenses`` array and a null best match. Texts are never truncated.
    Rows with the same id are treated as one document, rows with a null id are dropped, other columns are ignored, and
    empty input produces an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_overlap_ratio = threshold / (2 - threshold) - _EPSILON
    template_bigrams = [
        (name, _extract_bigrams(text))
        for name, text in (standard_templates() if templates is None else templates)
    ]
    anchors = sorted(
        {
            anchor
            for _, bigrams in template_bigrams
            for anchor in _select_anchors(set(bigrams), min_overlap_ratio)
        }
    )
    known_bigrams = sorted(
        {bigram for _, bigrams in template_bigrams for bigram in bigrams}
    )
    max_span = max(
        [
            1,
            *(
                2 * math.floor(len(bigrams) / min_overlap_ratio)
                for _, bigrams in template_bigrams
            ),
        ]
    )

    blocks = _with_known_bigrams(
        _blocks(docs.filter("doc_id IS NOT NULL"), anchors, max_span), known_bigrams
    )
    blocks = blocks.withColumn("present", F.array_distinct("known.bigram"))
    blocks = blocks.withColumn(
        "own_anchor",
        F.explode_outer(F.filter("present", lambda bigram: bigram.isin(anchors))),
    )
    # Join on the first shared anchor only, to avoid duplicate (block, template) pairs.
    join_condition = F.expr(
        "own_anchor = anchor AND NOT arrays_overlap(present, earlier_anchors)"
        " AND size(array_intersect(present, wording)) >= least_shared"
    )
    candidates = blocks.join(
        _build_template_table(docs, template_bigrams, min_overlap_ratio),
        join_condition,
        "left",
    )
    best_matches = _suppress_overlapping_matches(
        _find_matches(candidates, threshold, max_span).repartition("doc_id")
    )
    best_per_license = best_matches.groupBy("doc_id", "match.license").agg(
        F.min("match").alias("match")
    )
    ranked_sql = (
        "sort_array(transform(collect_list(match), m -> struct(m.rank, m.license)))"
    )
    licenses_sql = f"transform({ranked_sql}, m -> named_struct('license', m.license, 'dice', -m.rank))"
    doc_licenses = best_per_license.groupBy("doc_id").agg(
        F.expr(licenses_sql).alias("licenses")
    )
    return doc_licenses.withColumn("best", F.get("licenses", 0)).select(
        "doc_id", "best.license", "best.dice", "licenses"
    )


def _blocks(docs: DataFrame, anchors: list[str], max_span: int) -> DataFrame:
    """Return each block of ``max_span`` words where a match can start, with ``max_span`` words of context per side.

    ``offset`` is the position of ``words`` in the text, ``first`` is the position of the block in ``words``, and
    ``opens`` flags sentence starts and the end of the text. A text without anchors yields one row with a null block.
    """
    first_words = sorted({anchor.split()[0] for anchor in anchors})

    def make_anchor_predicate(words: Column) -> Callable[[Column, Column], Column]:
        return lambda word, pos: word.isin(first_words) & F.concat_ws(
            " ", word, F.get(words, pos + 1)
        ).isin(anchors)

    def build_block(block_id: Column) -> Column:
        offset = F.greatest(block_id - 1, F.lit(0)) * max_span
        slices = (
            F.slice(name, offset + 1, 3 * max_span + 1).alias(name)
            for name in ("words", "opens")
        )
        return F.struct(
            offset.alias("offset"),
            (block_id * max_span - offset).alias("first"),
            *slices,
        )

    texts = docs.select(
        "doc_id",
        F.replace(F.lower("text"), F.lit("licence"), F.lit("license")).alias("text"),
    )
    # Wrap the words in a single-element array so the text is split once rather than at every reference.
    has_anchor = F.exists(
        F.array(_split_words(F.col("text"))),
        lambda words: F.size(F.filter(words, make_anchor_predicate(words))) > 0,
    )
    sentences = F.when(
        has_anchor,
        F.transform(F.split("text", _SENTENCE_SEPARATOR_PATTERN), _split_words),
    )
    boundary_flags_sql = "concat(flatten(transform(sentences, s -> transform(s, (word, place) -> place = 0))), array(true)) AS opens"
    texts = texts.withColumn("sentences", sentences).selectExpr(
        "doc_id", "flatten(sentences) AS words", boundary_flags_sql
    )
    is_anchor = make_anchor_predicate(F.col("words"))
    block_ids = F.transform(
        "words",
        lambda word, pos: F.when(is_anchor(word, pos), (pos / max_span).cast("int")),
    )
    block_ids = F.transform(
        F.array_compact(block_ids),
        lambda idx: F.array(F.greatest(idx - 1, F.lit(0)), idx),
    )
    blocks = F.transform(F.array_distinct(F.flatten(block_ids)), build_block)
    texts = texts.select(
        "doc_id", F.xxhash64("words", "opens").alias("text_id"), blocks.alias("blocks")
    )
    return texts.select("doc_id", "text_id", F.inline_outer("blocks"))


def _with_known_bigrams(blocks: DataFrame, known_bigrams: list[str]) -> DataFrame:
    """Add ``bigrams``, sentence ``breaks``, and ``known`` bigrams with position and distance to the prior occurrence."""

    def locate_bigram(bigram: Column, pos: Column) -> Column:
        distance = F.array_position(F.reverse(F.slice("bigrams", 1, pos)), bigram)
        return F.when(
            bigram.isin(known_bigrams),
            F.struct(
                bigram.alias("bigram"), pos.alias("place"), distance.alias("back")
            ),
        )

    bigrams_sql = "transform(slice(words, 2, size(words)), (word, before) -> concat(words[before], ' ', word)) AS bigrams"
    breaks_sql = "array_compact(transform(opens, (is_open, place) -> if(is_open, place, NULL))) AS breaks"
    blocks = blocks.selectExpr("*", bigrams_sql, breaks_sql).drop("words")
    return blocks.withColumn(
        "known", F.array_compact(F.transform("bigrams", locate_bigram))
    )


def _find_matches(candidates: DataFrame, threshold: float, max_span: int) -> DataFrame:
    """Return each block-template ``match``, spanning bigrams ``start`` to ``stop``. Better matches sort first."""
    starts_sql = f"""filter(hits.place, start -> start BETWEEN first AND first + {max_span - 1}
        AND (opens[start] OR NOT array_contains(wording, bigrams[start - 1])))"""
    first_occurrences_sql = f"""filter(hits, hit -> hit.place BETWEEN start AND start + {max_span - 1}
        AND hit.back NOT BETWEEN 1 AND hit.place - start).place"""
    spans_from_start_sql = f"""transform(array({first_occurrences_sql}), stops -> filter(
        transform(stops, (stop, before) -> named_struct('start', start, 'stop', stop, 'shared', before + 1)),
        run -> run.shared >= least_shared AND (opens[run.stop + 2] OR NOT get(stops, run.shared) <=> run.stop + 1)
    ))[0]"""

    def count_distinct(start: Column, stop: Column) -> Column:
        return F.size(F.array_distinct(F.slice("bigrams", start + 1, stop - start + 1)))

    def score_span(span: Column) -> Column:
        sentence_start = F.array_max(F.filter("breaks", lambda pos: pos <= span.start))
        sentence_end = (
            F.array_min(F.filter("breaks", lambda pos: pos >= span.stop + 2)) - 2
        )
        template_size = F.size("wording")
        sentence_dice = F.when(
            sentence_end - sentence_start < max_span,
            2
            * span.shared
            / (count_distinct(sentence_start, sentence_end) + template_size),
        ).otherwise(0.0)
        partial_dice = (
            2
            * span.shared
            / (
                F.greatest(count_distinct(span.start, span.stop), template_size)
                + template_size
            )
        )
        fields = {
            "rank": -F.greatest(sentence_dice, partial_dice),
            "length_rank": -span.shared,
            "license": F.col("license"),
            "start": F.col("offset") + span.start,
            "stop": F.col("offset") + span.stop,
            "is_cut": sentence_dice < threshold,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    candidates = candidates.withColumn(
        "hits", F.expr("filter(known, hit -> array_contains(wording, hit.bigram))")
    )
    spans = F.expr(f"flatten(transform({starts_sql}, start -> {spans_from_start_sql}))")
    matches = F.filter(
        F.transform(spans, score_span), lambda match: -match["rank"] >= threshold
    )
    candidates = candidates.select("doc_id", "text_id", matches.alias("matches"))
    return candidates.select(
        "doc_id", "text_id", F.explode_outer("matches").alias("match")
    )


def _suppress_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Greedily select the best matches in each overlapping group, skipping any already at least half covered."""
    start_window = Window.partitionBy("doc_id", "text_id").orderBy("start")
    prev_max_stop = F.max("match.stop").over(
        start_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    matches = matches.select("*", "match.start").withColumn(
        "chain", F.when(F.col("start") > prev_max_stop, F.col("start"))
    )
    groups = matches.withColumn("chain", F.max("chain").over(start_window)).groupBy(
        "doc_id", "text_id", "chain"
    )
    overlap_sql = """aggregate(taken, 0,
        (total, t) -> total + greatest(least(t.stop, m.stop) - greatest(t.start, m.start) + 1, 0))"""
    selected_sql = f"""aggregate(ranked, slice(ranked, 1, 0),
        (taken, m) -> if(2 * {overlap_sql} >= -m.length_rank, taken, concat(taken, array(m))))"""
    is_ambiguous_sql = """m.is_cut AND m.rank > -1 AND exists(ranked,
        r -> r.start = m.start AND r.stop = m.stop AND r.rank = m.rank AND r.license <> m.license)"""
    groups = groups.agg(F.sort_array(F.collect_set("match")).alias("ranked"))
    return groups.selectExpr(
        "doc_id",
        f"explode_outer(filter({selected_sql}, m -> NOT ({is_ambiguous_sql}))) AS match",
    )


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, _WORD_SEPARATOR_PATTERN), "")


def _extract_bigrams(template_text: str) -> list[str]:
    words = filter(
        None,
        re.split(
            _WORD_SEPARATOR_PATTERN, template_text.lower().replace("licence", "license")
        ),
    )
    return list(map(" ".join, pairwise(words)))


def _select_anchors(bigrams: set[str], min_overlap_ratio: float) -> list[str]:
    """Select enough of the template's longest bigrams that every match must contain one (prefix filtering)."""
    longest_first = sorted(bigrams, key=lambda bigram: (-len(bigram), bigram))
    return longest_first[
        : len(bigrams) - math.ceil(min_overlap_ratio * len(bigrams)) + 1
    ]


def _build_template_table(
    docs: DataFrame,
    template_bigrams: list[tuple[str, list[str]]],
    min_overlap_ratio: float,
) -> DataFrame:
    """Build a lookup table with one row per template and ``anchor``."""
    rows = []
    for name, bigrams in template_bigrams:
        distinct_bigrams, anchors = sorted(set(bigrams)), _select_anchors(
            set(bigrams), min_overlap_ratio
        )
        min_overlap = max(math.ceil(len(distinct_bigrams) * min_overlap_ratio), 1)
        rows += [
            (anchor, anchors[:pos], min_overlap, name, distinct_bigrams)
            for pos, anchor in enumerate(anchors)
        ]
    schema = "anchor string, earlier_anchors array<string>, least_shared int, license string, wording array<string>"
    table = create_local_df(docs.sparkSession, rows, schema)
    return (
        F.broadcast(table)
        if sum(len(str(row)) for row in rows) <= MAX_BROADCAST_BYTES
        else table
    )
