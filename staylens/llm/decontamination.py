"""Detect benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Both sides keep only the minimum n-gram hash of every window. Identical windows select the same n-gram, so joining on
these fingerprints finds every shared window. Each fingerprint stores its surrounding words, and matches are verified
by extending them word by word over that context, so hash collisions never cause false positives.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm import batches
from staylens.llm.arrays import run_start_mask
from staylens.llm.batches import Columns
from staylens.llm.words import ALPHANUMERIC_LOWER, Words, ngram_length
from staylens.runtime import materialize

# A bitmap of the benchmark's fingerprints filters out non-matching fingerprints before the shuffle. It is capped at
# 32 MB; a larger benchmark only increases the number of false positives that reach the join.
BITS_PER_FINGERPRINT = 4096
MAX_BITMAP_BITS = 2**28

_FINGERPRINTS_TYPE = "array<struct<span: int, fingerprint: long, place: int, before: binary, onward: binary>>"
_DOCUMENT_KEY = ["doc_id", "text_hash"]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Flag the words of each document that are in a run of ``window`` words shared with a ``benchmark`` item.

    Shorter items must match in full. Words are runs of letters, digits and non-ASCII characters, with A-Z
    lower-cased. Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit``, the matched ``spans`` as
    0-based, half-open word ranges, the sorted ``item_ids`` as strings, and ``contaminated``.

    Null text has no words, an item without words matches nothing, and texts are never truncated. An item with a null
    ``item_id`` flags words but is not listed; duplicate item ids are listed once. Documents with a null id are dropped,
    duplicate documents each get a row, and other columns are ignored. An empty benchmark matches nothing, and empty
    ``docs`` returns an empty result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    )
    winnow = partial(_winnow_items, window=window)
    items = batches.map_partitions(
        items, winnow, f"item_id string, found {_FINGERPRINTS_TYPE}"
    )
    items = items.selectExpr("item_id", "inline(found)").drop("place").distinct()
    items = materialize(
        items.withColumnsRenamed({"before": "item_before", "onward": "item_onward"})
    )
    counts_by_span = dict(items.groupBy("span").count().collect())
    bitmap = docs.sparkSession.sparkContext.broadcast(
        _build_bitmap(items, sum(counts_by_span.values()))
    )

    doc_fingerprints = materialize(
        batches.map_slices(
            batches.select_text_bytes(docs).withColumn("text_hash", F.xxhash64("text")),
            partial(_winnow_documents, spans=sorted(counts_by_span), bitmap=bitmap),
            f"doc_id long, text_hash long, n_words long, found {_FINGERPRINTS_TYPE}",
        )
    )
    hits = _extend_matches(
        doc_fingerprints.selectExpr(*_DOCUMENT_KEY, "inline(found)").join(
            items, ["span", "fingerprint"]
        )
    )
    return doc_fingerprints.join(
        _merge_hits_per_document(hits), _DOCUMENT_KEY, "left"
    ).selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_hit, 0L) AS n_hit",
        "coalesce(spans, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
        "n_hit IS NOT NULL AS contaminated",
    )


def _iter_fingerprints(
    words: Words, span: int, bitmap: np.ndarray | None = None
) -> Iterator[tuple[int, tuple]]:
    """Yield (text index, fingerprint) for ``span``-word windows, with the left and right context a window can cover."""
    _, positions, hashes = words.winnow(span)
    selected = np.flatnonzero(run_start_mask(positions))
    if bitmap is not None:
        bit_indices = hashes[selected] & (64 * len(bitmap) - 1)
        selected = selected[(bitmap[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1]
    positions = positions[selected]
    bounds = words.bounds.tolist()
    context_size = span - ngram_length(span)
    text_indices = words.text_of(positions).tolist()
    hash_values = hashes[selected].view(np.int64).tolist()
    for text_idx, position, hash_value in zip(
        text_indices, positions.tolist(), hash_values
    ):
        left_context = words.passage(
            max(position - context_size, bounds[text_idx]), position
        )
        right_context = words.passage(
            position, min(position + span, bounds[text_idx + 1])
        )
        yield text_idx, (
            span,
            hash_value,
            position - bounds[text_idx],
            b" ".join(left_context.split()[::-1]),
            b" ".join(right_context.split()),
        )


def _winnow_items(slices: Iterable[pa.RecordBatch], window: int) -> Iterator[Columns]:
    for items in slices:
        spans = np.minimum(
            Words(items["text"].to_pylist(), ALPHANUMERIC_LOWER).counts, window
        )
        for span in set(spans.tolist()) - {0}:
            span_items = items.filter(spans == span)
            fingerprints: list[list[tuple]] = [[] for _ in range(len(span_items))]
            for text_idx, fingerprint in _iter_fingerprints(
                Words(span_items["text"].to_pylist(), ALPHANUMERIC_LOWER), span
            ):
                fingerprints[text_idx].append(fingerprint)
            yield span_items["item_id"], fingerprints


def _winnow_documents(
    docs: pa.RecordBatch, spans: list[int], bitmap: Broadcast
) -> Columns:
    words = Words(docs["text"].to_pylist(), ALPHANUMERIC_LOWER)
    fingerprints: list[list[tuple]] = [[] for _ in range(len(docs))]
    for span in spans:
        for text_idx, fingerprint in _iter_fingerprints(words, span, bitmap.value):
            fingerprints[text_idx].append(fingerprint)
    return docs["doc_id"], docs["text_hash"], words.counts, fingerprints


def _build_bitmap(items: DataFrame, count: int) -> np.ndarray:
    num_bits = min(BITS_PER_FINGERPRINT << count.bit_length(), MAX_BITMAP_BITS)
    by_cell = items.groupBy(
        F.expr(f"(fingerprint & {num_bits - 1}) div 64").alias("cell")
    )
    cell_masks = by_cell.agg(
        F.expr("bit_or(shiftleft(1L, int(fingerprint & 63)))").alias("bits")
    ).toArrow()
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _common_prefix_length(left: str, right: str) -> Column:
    """Return the length, in words, of the common prefix of two columns of space-separated words."""
    left, right = (F.split(F.col(name).cast("string"), " ") for name in (left, right))
    is_equal = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y) & (x != ""))
    return (F.array_position(F.array_append(is_equal, False), False) - 1).cast("int")


def _extend_matches(matches: DataFrame) -> DataFrame:
    """Extend each match in both directions and keep those that cover a full window."""
    start = F.col("place") - _common_prefix_length("before", "item_before")
    stop = F.col("place") + _common_prefix_length("onward", "item_onward")
    return matches.withColumns({"start": start, "stop": stop}).filter(
        "stop - start >= span"
    )


def _merge_hits_per_document(hits: DataFrame) -> DataFrame:
    """Merge each document's hits into maximal spans."""
    hit_ranges = "transform(collect_set((start, stop)), hit -> sequence(hit.start, hit.stop - 1))"
    hit_positions = f"sort_array(array_distinct(flatten({hit_ranges})))"
    aggregated = hits.groupBy(*_DOCUMENT_KEY).agg(
        F.expr(hit_positions).alias("words"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    run_starts = "filter(words, (word, at) -> NOT get(words, at - 1) <=> word - 1)"
    run_ends = "filter(words, (word, at) -> NOT get(words, at + 1) <=> word + 1)"
    spans = f"zip_with({run_starts}, {run_ends}, (first, last) -> named_struct('start', first, 'stop', last + 1))"
    return aggregated.selectExpr(
        *_DOCUMENT_KEY, "size(words) AS n_hit", f"{spans} AS spans", "item_ids"
    )
