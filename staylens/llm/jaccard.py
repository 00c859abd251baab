"""An exact self-join of documents by the Jaccard similarity of their word shingles.

The join builds on the segments of :mod:`staylens.llm.pigeonhole`:

1. Shuffle segment signatures across the corpus. Documents with too few shared signatures cannot match, so they are
   pruned and their shingles are never stored.
2. Deduplicate the remaining documents to one *representative* per distinct set.
3. Select each representative's rarest segments, as many as the pigeonhole principle requires. Similar sets both select
   their rarest shared segment and are assigned to the block keyed by its *home*, the smallest id with that segment.
4. Index each block with one-deletion neighbourhoods, probe it under a cost-based allocation, and verify the candidates.

A block that is too large for one task is split into stripes, and each pair of stripes is compared in a tile. Computing
components needs far fewer tiles than listing pairs: components are first found within each stripe, and the sets in the
block's largest component are not compared with each other again.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from staylens.llm import batches
from staylens.llm.arrays import lengths_to_offsets, mix64, find_runs, run_start_mask
from staylens.llm.batches import Columns
from staylens.llm.components import connected_components
from staylens.llm.pigeonhole import SegmentIndex, Segments, SizeBands
from staylens.llm.words import WHITESPACE_DELIMITED_LOWER, Words
from staylens.runtime import materialize, releasing_shuffles

STRIPE_SHINGLES = 2**18
_SIGNATURE_DTYPE = np.dtype(
    [("key", "u8"), ("doc_id", "i8"), ("is_guest", "?"), ("is_shared", "?")]
)
_TILE_KEY = ["home", "tile_row", "tile_column"]


class JaccardJoin:
    """Matches documents whose sets of ``shingle_words``-word shingles have a similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with A-Z lower-cased; shingles are compared by 64-bit hashes. A text with fewer
    words is one shingle, a null or blank text has none and matches nothing, and texts are never truncated. The
    threshold is inclusive. Rows with a null ``doc_id`` are dropped, duplicate ids keep the row with the greatest
    ``text``, other columns are ignored, and empty input returns empty results.

    ``stripe_sets`` is the approximate number of sets per stripe, which limits task size. It does not affect results.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        stripe_sets: int = 512,
    ):
        if shingle_words < 1:
            raise ValueError("a shingle has at least one word")
        self._bands = SizeBands(threshold)
        self._stripe_sets = stripe_sets
        with releasing_shuffles(docs.sparkSession):
            self._documents = materialize(self._screen(docs, shingle_words))
            by_digest = self._documents.filter("digest IS NOT NULL").groupBy(
                "digest", "n_shingles"
            )
            self._sets = materialize(
                by_digest.agg(
                    F.min("doc_id").alias("doc_id"),
                    F.first("shingles").alias("shingles"),
                )
            )
            self._blocks = materialize(self._assign_blocks())

    def members(self) -> DataFrame:
        """Return each document's ``n_shingles`` and ``representative``, the smallest id with the same non-empty set."""
        documents = self._documents.select("doc_id", "n_shingles", "digest")
        candidates = documents.join(
            self._sets.selectExpr("digest", "doc_id AS representative"), "digest"
        ).drop("digest")
        return candidates.union(
            documents.filter("digest IS NULL").select("doc_id", "n_shingles", "doc_id")
        )

    def pairs(self) -> DataFrame:
        """Return all similar pairs of representatives as (``doc_id``, ``other_id``, ``similarity``), smaller id first."""
        tiles = self._tiles(
            self._blocks.withColumns(
                {"component": F.col("doc_id"), "is_settled": F.lit(False)}
            )
        )
        return self._search(
            tiles, _find_similar_pairs, "doc_id long, other_id long, similarity double"
        ).distinct()

    def components(self) -> DataFrame:
        """Return each document's ``n_shingles`` and ``component_id``, the smallest id in its connected component."""
        stripe_counts = materialize(
            self._blocks.groupBy("home").agg(self._stripe_count().alias("stripes"))
        )
        blocks = self._blocks.join(stripe_counts, "home")
        stripe_ids = F.expr(
            "if(doc_id = home, sequence(0, stripes - 1), array(pmod(xxhash64(doc_id, home), stripes)))"
        )
        striped = blocks.withColumn("stripe", F.explode(stripe_ids))
        labels = connected_components(
            self._merges(
                striped.selectExpr(
                    "*",
                    "stripe AS tile_row",
                    "stripe AS tile_column",
                    "doc_id AS component",
                )
            )
        )
        if stripe_counts.filter("stripes > 1").count():
            tiles = self._tiles(
                _mark_largest_component(
                    blocks.filter("stripes > 1").drop("stripes"), labels
                )
            )
            labels = connected_components(labels.union(self._merges(tiles)))
        labelled = self.members().join(
            labels.toDF("representative", "component"), "representative", "left"
        )
        return labelled.selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component, representative) AS component_id",
        )

    def _screen(self, docs: DataFrame, shingle_words: int) -> DataFrame:
        """Return each document's ``n_shingles``, with ``digest`` and ``shingles`` set only for match candidates."""
        texts = batches.deduplicate_by_id(docs)
        bands = self._bands
        shared_counts = batches.shuffle_records(
            texts,
            _SIGNATURE_DTYPE,
            expected=int(
                2
                * batches.estimate_word_count(docs)
                * (bands.segment_counts[-1] / bands.tops[-1])
            ),
            extract=partial(
                _build_signature_records, shingle_words=shingle_words, bands=bands
            ),
            combine=_salt_duplicate_keys,
            reduce=_count_shared_signatures,
            schema="doc_id long, own int, as_guest int",
        )
        shared_counts = shared_counts.groupBy("doc_id").agg(
            F.sum("own").alias("own"), F.sum("as_guest").alias("as_guest")
        )
        return batches.map_slices(
            texts.join(shared_counts, "doc_id", "left").fillna(0, ["own", "as_guest"]),
            partial(_build_candidate_sets, shingle_words=shingle_words, bands=bands),
            "doc_id long, n_shingles long, digest binary, shingles binary",
        )

    def _assign_blocks(self) -> DataFrame:
        """Return (``home``, ``doc_id``, ``n_shingles``) for every set in every block, including the home set."""
        entries = batches.map_slices(
            self._sets.select("doc_id", "shingles"),
            partial(_build_band_entries, bands=self._bands),
            "doc_id long, is_guest boolean, spare int, signatures array<long>",
        )
        segments = materialize(entries).selectExpr(
            "doc_id", "is_guest", "spare", "explode(signatures) AS signature"
        )
        frequencies = segments.groupBy("signature").agg(
            F.count("*").alias("holders"), F.min("doc_id").alias("home")
        )
        shared_segments = segments.join(
            materialize(frequencies.filter("holders > 1")), "signature"
        )
        by_frequency_desc = F.sort_array(
            F.collect_list(F.struct("holders", "home")), asc=False
        )
        ranked = shared_segments.groupBy("doc_id", "is_guest", "spare").agg(
            by_frequency_desc["home"].alias("homes")
        )
        assignments = ranked.selectExpr(
            "doc_id",
            "explode(array_distinct(slice(homes, spare + 1, size(homes)))) AS home",
        )
        blocks = (
            assignments.filter("doc_id != home")
            .selectExpr("home", "explode(array(doc_id, home)) AS doc_id")
            .distinct()
        )
        return blocks.join(self._sets.select("doc_id", "n_shingles"), "doc_id")

    def _stripe_count(self, predicate: str = "true") -> Column:
        """Return the number of stripes needed for a block's sets matching ``predicate``, by set or shingle count."""
        stripe_fraction = f"least(1, greatest(n_shingles / {STRIPE_SHINGLES}, 1 / {self._stripe_sets}))"
        return F.expr(
            f"(sum(if({predicate}, ceil({stripe_fraction} * 65536), 0)) + 65535) div 65536"
        )

    def _tiles(self, blocks: DataFrame) -> DataFrame:
        """Replicate sets so every pair in a block shares a tile, unless both are ``is_settled``. Unsettled stripes come first."""
        stripe_counts = blocks.groupBy("home").agg(
            self._stripe_count("NOT is_settled").alias("open"),
            self._stripe_count("is_settled").alias("settled"),
        )
        stripe_expr = "if(is_settled, open + pmod(xxhash64(doc_id), settled), pmod(xxhash64(doc_id), open))"
        striped = blocks.join(
            materialize(stripe_counts.filter("open > 0")), "home"
        ).withColumn("stripe", F.expr(stripe_expr))
        replicated = striped.selectExpr(
            "*",
            "explode(sequence(0, if(is_settled, open, open + settled) - 1)) AS other",
        )
        return replicated.selectExpr(
            "*",
            "least(stripe, other) AS tile_row",
            "greatest(stripe, other) AS tile_column",
        )

    def _merges(self, tiles: DataFrame) -> DataFrame:
        return self._search(tiles, _merge_components, "node long, component long")

    def _search(
        self,
        tiles: DataFrame,
        search_fn: Callable[["_Tile"], Iterable[tuple]],
        schema: str,
    ) -> DataFrame:
        bands = self._bands

        def search_partition(slices: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
            groups = batches.iter_row_groups(slices, len(_TILE_KEY))
            partition_tiles = (
                _Tile(sets, bands, is_diagonal=row == column)
                for (_, row, column), sets in groups
            )
            return batches.rows_to_column_batches(
                result for tile in partition_tiles for result in search_fn(tile)
            )

        tile_sets = tiles.join(self._sets.select("doc_id", "shingles"), "doc_id")
        tile_sets = tile_sets.select(
            *_TILE_KEY, "doc_id", "stripe", "component", "shingles"
        )
        return batches.map_partitions(
            tile_sets.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY),
            search_partition,
            schema,
        )


def _mark_largest_component(blocks: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each set's ``component``, and flag the sets in their block's largest component as ``is_settled``."""
    labelled = blocks.join(labels.toDF("doc_id", "component"), "doc_id", "left")
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "doc_id"))
    )
    component_sizes = labelled.groupBy("home", "component").count()
    largest = materialize(
        component_sizes.groupBy("home").agg(
            F.max_by("component", "count").alias("largest")
        )
    )
    # Materialize, because AQE only splits a skewed join when nothing downstream depends on its output partitioning.
    return materialize(
        labelled.join(largest, "home").withColumn(
            "is_settled", F.expr("component = largest")
        )
    )


def _build_signature_records(
    docs: pa.RecordBatch, shingle_words: int, bands: SizeBands
) -> np.ndarray:
    segments = Segments(
        *Words(docs["text"].to_pylist(), WHITESPACE_DELIMITED_LOWER).shingle_sets(
            shingle_words
        ),
        bands,
    )
    records = np.zeros(len(segments.signatures), _SIGNATURE_DTYPE)
    records["key"], records["is_guest"] = (
        segments.signatures,
        segments.is_guest[segments.entry],
    )
    records["doc_id"] = docs["doc_id"].to_numpy()[segments.member][segments.entry]
    return records


def _find_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all duplicated keys, and the same indices without each key's first in sort order."""
    order = np.argsort(keys)
    is_repeat = ~run_start_mask(keys[order])
    return order[is_repeat | np.roll(is_repeat, -1)], order[is_repeat]


def _salt_duplicate_keys(records: np.ndarray) -> np.ndarray:
    """Mark duplicate keys in a chunk as shared. Keep one record for each key's bucket and salt the rest to avoid skew."""
    duplicate_indices, indices_to_salt = _find_duplicate_keys(records["key"])
    records["is_shared"][duplicate_indices] = True
    records["key"][indices_to_salt] = mix64(records["doc_id"][indices_to_salt])
    return records


def _count_shared_signatures(records: np.ndarray) -> Columns:
    is_shared = records["is_shared"].copy()
    is_shared[_find_duplicate_keys(records["key"])[0]] = True
    doc_ids = records["doc_id"][is_shared]
    is_guest = records["is_guest"][is_shared]
    order = np.argsort(doc_ids)
    starts, lengths = find_runs(doc_ids[order])
    guest_counts = np.add.reduceat(is_guest[order], starts, dtype=np.int64)
    return doc_ids[order[starts]], lengths - guest_counts, guest_counts


def _build_candidate_sets(
    docs: pa.RecordBatch, shingle_words: int, bands: SizeBands
) -> Columns:
    shingles, bounds = Words(
        docs["text"].to_pylist(), WHITESPACE_DELIMITED_LOWER
    ).shingle_sets(shingle_words)
    sizes = np.diff(bounds)
    doc_indices, band, is_guest = bands.entries(sizes)
    shared_counts = np.where(
        is_guest,
        docs["as_guest"].to_numpy()[doc_indices],
        docs["own"].to_numpy()[doc_indices],
    )
    packed: list[bytes | None] = [None] * len(docs)
    for row in doc_indices[
        shared_counts > bands.spare_segments(sizes[doc_indices], band)
    ]:
        packed[row] = shingles[bounds[row] : bounds[row + 1]].tobytes()
    return (
        docs["doc_id"],
        sizes,
        [elements and xxh3_128_digest(elements) for elements in packed],
        packed,
    )


def _build_band_entries(sets: pa.RecordBatch, bands: SizeBands) -> Columns:
    elements = [
        np.frombuffer(packed, np.uint64) for packed in sets["shingles"].to_pylist()
    ]
    segments = Segments(
        np.concatenate(elements), lengths_to_offsets(list(map(len, elements))), bands
    )
    signatures = pa.ListArray.from_arrays(
        segments.bounds, segments.signatures.view(np.int64)
    )
    spare_counts = bands.spare_segments(segments.sizes, segments.band)
    return (
        sets["doc_id"].take(segments.member),
        segments.is_guest,
        spare_counts,
        signatures,
    )


class _Tile:
    """The sets compared in one tile: within a single stripe on the diagonal, otherwise across two stripes."""

    def __init__(self, sets: Iterable[tuple], bands: SizeBands, is_diagonal: bool):
        *columns, packed = zip(*sorted(sets, key=lambda row: len(row[-1])))
        self.doc_ids, self._stripes, self.components = map(np.array, columns)
        self.index = SegmentIndex(
            [np.frombuffer(elements, np.uint64) for elements in packed], bands
        )
        self._is_diagonal = is_diagonal

    def candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        for probe, candidates in self.index.candidates():
            yield probe, (
                candidates
                if self._is_diagonal
                else candidates[self._stripes[candidates] != self._stripes[probe]]
            )


def _find_similar_pairs(tile: _Tile) -> Iterator[tuple[int, int, float]]:
    for probe, candidates in tile.candidates():
        for match_idx, similarity in zip(*tile.index.verify(probe, candidates)):
            yield *sorted(tile.doc_ids[[probe, match_idx]].tolist()), similarity


def _merge_components(tile: _Tile) -> set[tuple[int, int]]:
    labels = tile.components.copy()
    for probe, candidates in tile.candidates():
        tile.index.connect(probe, candidates, labels)
    return {
        (old, new)
        for old, new in zip(tile.components.tolist(), labels.tolist())
        if old != new
    }
