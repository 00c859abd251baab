"""Cross-document substring deduplication using relative Lempel-Ziv (RLZ) parsing.

Every document is a reference block for all later ones. Parsing against a block that shares no window with the
document cannot produce a long factor, so the job first routes each passage to the block it needs to be compared with:

1. Each window's *seed* is its minimum-hash n-gram. The earliest document containing a seed is that seed's *reference*
   document (the ``home`` column).
2. Consecutive windows with the same reference are shuffled to it as one passage and factorized greedily against its
   suffix array. Factors at least one window long are duplicate spans.
3. A window that crosses a factor boundary and is not in the reference may still occur in another earlier document.
   That document has the same seed, so it leaves the same window *unresolved* (the ``unsettled`` column). Unresolved
   windows are compared with each other.

Seeds are only used for routing, so a seed hash collision adds work but does not affect the result. Factors are matched
word for word, and the windows in step 3 by a 128-bit digest.

To limit skew, a hot seed is split across several references so that no task receives all of its documents. Its earliest
reference is then flagged ``is_open``: not every later document is parsed against it, so its windows are also included
in step 3.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from staylens.llm import batches
from staylens.llm.arrays import (
    lengths_to_offsets,
    mix64,
    sequence_ids,
    find_runs,
    run_start_mask,
    sums,
)
from staylens.llm.batches import Columns
from staylens.llm.rlz import ReferenceBlock
from staylens.llm.words import WHITESPACE_DELIMITED, Words, ngram_length
from staylens.operators.skew import configured_chunk_rows

# A seed found in more than this many documents of a task's chunk is salted and gets a reference within that chunk.
HOT_SEED_THRESHOLD = 8
# Number of spans a task compares locally per batch before the shuffle.
DEDUP_BATCH_SIZE = 2**16

_SEED_DTYPE = np.dtype(
    [
        ("key", "u8"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("windows", "i4"),
        ("is_open", "?"),
    ]
)
_RESULT_SCHEMA = "doc_id long, text binary, n_words long, n_removed long, spans array<struct<start: int, stop: int>>"


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs in a document with a smaller ID.

    Words are split on ASCII whitespace and compared exactly, always against the original input. Returns one row per
    ``doc_id`` with the remaining ``text`` (spacing preserved), ``n_words`` before removal, ``n_removed``, and the
    removed ``spans`` as zero-based, half-open word ranges.

    Repeats within a document are kept. Null text stays null and has no words, texts shorter than the window are
    unchanged, and long texts are never truncated. Rows with a null ID are dropped, duplicate IDs keep the maximum
    text, other columns are ignored, and empty input returns an empty result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = batches.deduplicate_by_id(docs)
    routes = batches.shuffle_records(
        texts,
        _SEED_DTYPE,
        expected=2
        * batches.estimate_word_count(docs)
        // (window - ngram_length(window) + 2),
        extract=partial(_extract_seeds, window=window),
        combine=_salt_hot_seeds,
        reduce=partial(
            _assign_seeds_to_blocks,
            most_visitors=max(configured_chunk_rows(docs.sparkSession) // 10, 2),
        ),
        schema="doc_id long, home long, is_open boolean, start int, windows int",
    )
    routed = texts.join(_collect_per_document(routes, "routes"), "doc_id")
    passages = batches.map_slices(
        routed,
        partial(_extract_passages, window=window),
        "home long, doc_id long, is_open boolean, start int, words binary",
    )
    parsed = batches.map_partitions(
        passages.repartition("home").sortWithinPartitions("home", "doc_id"),
        partial(_parse_partition, window=window),
        "doc_id long, start int, stop int, unsettled binary",
    )
    # Resolved spans only pass through this shuffle. Partition them by doc_id to avoid skew on the null digest.
    digest_window = Window.partitionBy(
        "unsettled", F.when(F.col("unsettled").isNull(), F.col("doc_id"))
    )
    spans = parsed.withColumn("earliest", F.min("doc_id").over(digest_window))
    spans = spans.filter("unsettled IS NULL OR doc_id > earliest").select(
        "doc_id", "start", "stop"
    )
    deduped = batches.map_slices(
        texts.join(_collect_per_document(spans, "spans"), "doc_id", "left"),
        _remove_spans,
        _RESULT_SCHEMA,
    )
    return deduped.withColumn("text", F.col("text").cast("string"))


def _collect_per_document(df: DataFrame, output_col: str) -> DataFrame:
    """Collect each document's rows into an array of structs.

    There are at most a few rows per word, so the array size is bounded by the document length.
    """
    return df.groupBy("doc_id").agg(
        F.collect_list(F.struct(*df.columns[1:])).alias(output_col)
    )


def _extract_seeds(docs: pa.RecordBatch, window: int) -> np.ndarray:
    """Return one record for each run of consecutive windows that share a seed."""
    words = Words(docs["text"].to_pylist(), WHITESPACE_DELIMITED)
    window_starts, _, hashes = words.winnow(window)
    text_idx = sequence_ids(np.maximum(words.counts - window + 1, 0))
    run_starts, run_lengths = find_runs(hashes, text_idx)
    seeds = np.zeros(len(run_starts), _SEED_DTYPE)
    text_idx = text_idx[run_starts]
    seeds["key"], seeds["doc_id"] = (
        hashes[run_starts],
        docs["doc_id"].to_numpy()[text_idx],
    )
    seeds["start"], seeds["windows"] = (
        window_starts[run_starts] - words.bounds[text_idx],
        run_lengths,
    )
    return seeds


def _find_repeated_seeds(
    seeds: np.ndarray, threshold: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the records whose key occurs in more than ``threshold`` documents.

    Returns each record's index, along with the document count and smallest ``doc_id`` for its key.
    """
    order = np.argsort(seeds["key"])
    _, run_lengths = find_runs(seeds["key"][order])
    indices = order[np.repeat(run_lengths > threshold, run_lengths)]
    indices = indices[np.lexsort((seeds["doc_id"][indices], seeds["key"][indices]))]
    keys = seeds["key"][indices]
    doc_ids = seeds["doc_id"][indices]
    run_starts, run_lengths = find_runs(keys)
    doc_counts = np.repeat(
        sums(run_start_mask(keys, doc_ids), lengths_to_offsets(run_lengths)),
        run_lengths,
    )
    mask = doc_counts > threshold
    return (
        indices[mask],
        doc_counts[mask],
        np.repeat(doc_ids[run_starts], run_lengths)[mask],
    )


def _salt_hot_seeds(seeds: np.ndarray) -> np.ndarray:
    """Salt each hot seed with its smallest ``doc_id`` in this chunk.

    Only that document is also emitted under the unsalted key, as the group's representative.
    """
    hot_idx, _, min_doc_ids = _find_repeated_seeds(seeds, HOT_SEED_THRESHOLD)
    representatives = seeds[hot_idx[seeds["doc_id"][hot_idx] == min_doc_ids]]
    representatives["is_open"] = True
    seeds["key"][hot_idx] = mix64(seeds["key"][hot_idx] + mix64(min_doc_ids))
    return np.concatenate([seeds, representatives])


def _assign_seeds_to_blocks(seeds: np.ndarray, most_visitors: int) -> Columns:
    """Assign a reference document to every seed shared by multiple documents.

    A seed in more than ``most_visitors`` documents is split into hash buckets, each with an ``is_open`` reference.
    """
    repeated_idx, doc_counts, _ = _find_repeated_seeds(seeds, 1)
    open_singleton_idx = np.setdiff1d(
        np.flatnonzero(seeds["is_open"]), repeated_idx, assume_unique=True
    )
    seeds = seeds[np.concatenate([repeated_idx, open_singleton_idx])]
    doc_counts = np.concatenate([doc_counts, np.ones_like(open_singleton_idx)])

    # Power-of-two bucket counts give adjacent seeds the same references, which avoids fragmenting passages.
    num_buckets = 2 ** np.ceil(
        np.log2(np.maximum(doc_counts / most_visitors, 1))
    ).astype(np.uint64)
    buckets = mix64(seeds["doc_id"]) % num_buckets
    seeds["is_open"] |= num_buckets > 1
    order = np.lexsort((seeds["doc_id"], buckets, seeds["key"]))
    seeds = seeds[order]
    starts, lengths = find_runs(seeds["key"], buckets[order])
    ref_ids = np.repeat(seeds["doc_id"][starts], lengths)
    is_open = np.repeat(
        sums(seeds["is_open"], lengths_to_offsets(lengths)) > 0, lengths
    ) & (ref_ids == seeds["doc_id"])
    return (
        seeds["doc_id"].copy(),
        ref_ids,
        is_open,
        seeds["start"].copy(),
        seeds["windows"].copy(),
    )


def _extract_passages(docs: pa.RecordBatch, window: int) -> Columns:
    """Merge adjacent windows routed to the same reference into passages and extract their text."""
    words = Words(docs["text"].to_pylist(), WHITESPACE_DELIMITED)
    text_idx = sequence_ids(docs["routes"].value_lengths().to_numpy())
    ref_ids, is_open, start, num_windows = (
        np.asarray(field) for field in docs["routes"].flatten().flatten()
    )
    order = np.lexsort((start, is_open, ref_ids, text_idx))
    ref_ids, is_open, start, stop = (
        ref_ids[order],
        is_open[order],
        start[order],
        (start + num_windows)[order],
    )
    run_starts, run_lengths = find_runs(
        text_idx, ref_ids, is_open, np.cumsum(start > np.roll(stop, 1))
    )
    text_idx = text_idx[run_starts]
    start = start[run_starts]
    stop = stop[run_starts + run_lengths - 1] + window - 1
    passages = list(
        map(
            words.passage,
            (words.bounds[text_idx] + start).tolist(),
            (words.bounds[text_idx] + stop).tolist(),
        )
    )
    return (
        ref_ids[run_starts],
        docs["doc_id"].take(text_idx),
        is_open[run_starts],
        start,
        passages,
    )


def _parse_partition(
    slices: Iterable[pa.RecordBatch], window: int
) -> Iterator[Columns]:
    """Parse each block in a partition. Within a batch, equal windows stay unresolved only in the earliest document."""
    spans = (
        span
        for (ref_id,), passages in batches.iter_row_groups(slices, 1)
        for span in _parse_block(ref_id, passages, window)
    )
    for doc_ids, starts, stops, digests in batches.rows_to_column_batches(
        spans, DEDUP_BATCH_SIZE
    ):
        min_doc_ids: dict[bytes | None, int] = {}
        for doc_id, digest in zip(doc_ids, digests):
            min_doc_ids[digest] = min(doc_id, min_doc_ids.get(digest, doc_id))
        unresolved = [
            digest if min_doc_ids[digest] == doc_id else None
            for doc_id, digest in zip(doc_ids, digests)
        ]
        yield doc_ids, starts, stops, unresolved


def _parse_block(
    ref_id: int, passages: Iterable[tuple], window: int
) -> Iterator[tuple[int, int, int, bytes | None]]:
    """Index the reference document's passages, which must come first, and parse the other passages against them."""
    ref_passages, block = [], None
    for doc_id, is_open, offset, text in passages:
        words = text.split()
        if doc_id == ref_id:
            ref_passages.append(words)
            spans = (
                [
                    (start, start + window, False)
                    for start in range(len(words) - window + 1)
                ]
                if is_open
                else []
            )
        else:
            block = block or ReferenceBlock(ref_passages)
            spans = block.parse(words, window)
        for start, stop, is_matched in spans:
            digest = (
                None if is_matched else xxh3_128_digest(b" ".join(words[start:stop]))
            )
            yield doc_id, offset + start, offset + stop, digest


def _remove_spans(docs: pa.RecordBatch) -> Columns:
    """Remove each span and its trailing whitespace from the text."""
    texts = docs["text"].to_pylist()
    words = Words(texts, WHITESPACE_DELIMITED)
    merged = [_merge_spans(spans or []) for spans in docs["spans"].to_pylist()]
    for text_idx, spans in enumerate(merged):
        if spans:
            text, word_slice = texts[text_idx], slice(
                words.bounds[text_idx], words.bounds[text_idx + 1]
            )
            word_starts = np.append(
                words.starts[word_slice] - words.offsets[text_idx], len(text)
            )
            edges = [0, *word_starts[np.ravel(spans)].tolist(), len(text)]
            texts[text_idx] = b"".join(
                text[start:stop] for start, stop in zip(edges[0::2], edges[1::2])
            )
    removed_counts = [sum(stop - start for start, stop in spans) for spans in merged]
    return docs["doc_id"], texts, words.counts, removed_counts, merged


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, stop in sorted((span["start"], span["stop"]) for span in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], stop))
        else:
            merged.append((start, stop))
    return merged
