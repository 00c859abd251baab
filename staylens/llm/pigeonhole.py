"""Pigeonhole filter for Jaccard similarity (Deng, Li, Wen and Feng, 2015).

Two similar sets differ in at most ``d`` elements, where ``d`` is derived from their sizes. Elements are hashed into
segments, and each segment is allocated a budget of 0, 1 or 2 so that the budgets sum to ``d + 1``. At least one segment
then has fewer differences than its budget: its two subsets are either equal or differ by a single deletion.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from staylens.llm.arrays import (
    lengths_to_offsets,
    mix64,
    sequence_ids,
    concat_ranges,
    run_start_mask,
    sums,
)

BAND_RATIO = 1.6
# Using more than the required d + 1 segments lets a set skip segments that are frequent due to boilerplate.
SPARE_SEGMENTS = 1.2
MAX_SET_SIZE = 2**31
# Verify candidates in growing batches: after one match, the rest of that connected component can be skipped.
INITIAL_BATCH_SIZE = 8


class SizeBands:
    """Groups sets into size bands that share a segment count. A pair is compared in the band of its smaller set.

    Each set therefore has one *entry* in its own band, plus a *guest* entry in the band below if it could match a set
    in that band.
    """

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._shared, self._all = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )
        upper_bounds = [1]
        while upper_bounds[-1] < MAX_SET_SIZE:
            upper_bounds.append(
                max(
                    math.ceil(upper_bounds[-1] * BAND_RATIO),
                    self.largest_partner(upper_bounds[-1]),
                )
            )
        self.tops = np.array(upper_bounds)
        min_segments = (
            self.most_differences(self.tops, self.largest_partner(self.tops)) + 1
        )
        self.segment_counts = np.ceil(SPARE_SEGMENTS * min_segments).astype(np.int64)

    def is_similar(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return intersection * self._all >= union * self._shared

    def largest_partner(self, size: np.ndarray | int) -> np.ndarray | int:
        return size * self._all // self._shared

    def most_differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        return (
            (size + other_size)
            * (self._all - self._shared)
            // (self._all + self._shared)
        )

    def entries(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the set id, band and guest flag of each entry, ordered by set. Empty sets have no entries."""
        primary_bands = np.searchsorted(self.tops, sizes)
        counts = (sizes > 0).astype(np.int64) + (
            (primary_bands > 0)
            & (sizes <= self.largest_partner(self.tops[primary_bands - 1]))
        )
        set_ids = sequence_ids(counts)
        is_guest = concat_ranges(0, counts) > 0
        return set_ids, primary_bands[set_ids] - is_guest, is_guest

    def spare_segments(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return how many segments each entry can skip while still sharing a segment with every similar set."""
        max_other_size = np.where(
            sizes > self.tops[bands], self.tops[bands], self.largest_partner(sizes)
        )
        return (
            self.segment_counts[bands]
            - self.most_differences(sizes, max_other_size)
            - 1
        )


class Segments:
    """Segment subsets for a batch of sets, stored as ``signatures`` with per-entry offsets in ``bounds``.

    A signature is the sum of the subset's elements and a constant for its band and segment.
    """

    def __init__(self, elements: np.ndarray, set_offsets: np.ndarray, bands: SizeBands):
        sizes = np.diff(set_offsets)
        self.member, self.band, self.is_guest = bands.entries(sizes)
        self.sizes, segment_counts = sizes[self.member], bands.segment_counts[self.band]
        self.bounds = lengths_to_offsets(segment_counts)
        self.entry = sequence_ids(segment_counts)
        self.elements = elements[concat_ranges(set_offsets[self.member], self.sizes)]
        local_segment_ids = (self.elements >> 32) * np.repeat(
            segment_counts, self.sizes
        ).view(np.uint64) >> 32
        self.segment_of_element = np.repeat(
            self.bounds[:-1], self.sizes
        ) + local_segment_ids.view(np.int64)
        self.signatures = mix64(concat_ranges(self.band << 40, segment_counts))
        np.add.at(self.signatures, self.segment_of_element, self.elements)

    def deletions(self) -> np.ndarray:
        """Return, for each element, the signature of its segment with that element removed."""
        return self.signatures[self.segment_of_element] - self.elements


class _Postings:
    """Inverted index from signatures to set ids, with a single vectorized lookup for all probes."""

    def __init__(self, signatures: np.ndarray, set_ids: np.ndarray, probes: np.ndarray):
        order = np.argsort(signatures)
        signatures = signatures[order]
        self._members = set_ids[order]
        self._first = np.searchsorted(signatures, probes)
        hits = np.flatnonzero(signatures.take(self._first, mode="clip") == probes)
        self.lengths = np.zeros(len(probes), np.int64)
        self.lengths[hits] = (
            np.searchsorted(signatures, probes[hits], side="right") - self._first[hits]
        )

    def members(self, probe_indices: np.ndarray) -> np.ndarray:
        return self._members[
            concat_ranges(self._first[probe_indices], self.lengths[probe_indices])
        ]


def allocate(
    exact_costs: np.ndarray, deletion_costs: np.ndarray, total: int
) -> np.ndarray:
    """Greedily allocate a budget of ``total`` to the segments where it adds the fewest candidates."""
    marginal_costs = np.concatenate(
        [exact_costs, np.maximum(deletion_costs, exact_costs)]
    )
    return np.bincount(
        np.argsort(marginal_costs, kind="stable")[:total] % len(exact_costs),
        minlength=len(exact_costs),
    )


class SegmentIndex:
    """Index of segment subsets and their one-deletion neighborhoods. Expects non-empty sets in ascending size order."""

    def __init__(self, sets: Sequence[np.ndarray], bands: SizeBands):
        self._bands = bands
        self._sizes = np.array([len(elements) for elements in sets])
        self._bounds = lengths_to_offsets(self._sizes)
        elements = np.concatenate(sets)
        self._segments = Segments(elements, self._bounds, bands)
        order = np.argsort(elements)
        self._numbers = np.empty(len(elements), np.int64)
        self._numbers[order] = np.cumsum(run_start_mask(elements[order])) - 1
        self._marks = np.zeros(len(elements), bool)

    def candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each entry's set id and the earlier sets that pass the filter. Every similar pair appears once."""
        segments, bands = self._segments, self._bands
        signatures = segments.signatures
        deletions = segments.deletions()
        segment_ids = segments.segment_of_element
        set_ids = segments.member[segments.entry]
        is_indexed = ~segments.is_guest[segments.entry]
        exact_postings = _Postings(
            signatures[is_indexed], set_ids[is_indexed], signatures
        )
        subset_postings = _Postings(
            signatures[is_indexed], set_ids[is_indexed], deletions
        )
        superset_postings = _Postings(
            deletions[is_indexed[segment_ids]],
            set_ids[segment_ids[is_indexed[segment_ids]]],
            signatures,
        )
        exact_costs = exact_postings.lengths - is_indexed
        deletion_costs = superset_postings.lengths + np.bincount(
            segment_ids, subset_postings.lengths, len(signatures)
        )
        budgets = (
            bands.most_differences(
                segments.sizes, np.minimum(segments.sizes, bands.tops[segments.band])
            )
            + 1
        )
        element_offsets = lengths_to_offsets(segments.sizes)

        for entry in np.flatnonzero(segments.member).tolist():
            probe, (start, stop) = (
                segments.member[entry],
                segments.bounds[entry : entry + 2],
            )
            allocation = allocate(
                exact_costs[start:stop], deletion_costs[start:stop], budgets[entry]
            )
            elements = np.arange(*element_offsets[entry : entry + 2])
            is_candidate = np.zeros(len(self._sizes), bool)
            is_candidate[exact_postings.members(start + np.flatnonzero(allocation))] = (
                True
            )
            is_candidate[
                superset_postings.members(start + np.flatnonzero(allocation == 2))
            ] = True
            is_candidate[
                subset_postings.members(
                    elements[allocation[segment_ids[elements] - start] == 2]
                )
            ] = True
            candidate_ids = np.flatnonzero(is_candidate[:probe])
            yield probe, candidate_ids[
                bands.is_similar(self._sizes[candidate_ids], self._sizes[probe])
            ]

    def verify(
        self, probe: int, candidate_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact Jaccard similarities of the candidates that meet the threshold with ``probe``."""
        probe_elements = self._numbers[self._bounds[probe] : self._bounds[probe + 1]]
        sizes = self._sizes[candidate_ids]
        self._marks[probe_elements] = True
        intersection = sums(
            self._marks[
                self._numbers[concat_ranges(self._bounds[candidate_ids], sizes)]
            ],
            lengths_to_offsets(sizes),
        )
        self._marks[probe_elements] = False
        union = sizes + len(probe_elements) - intersection
        is_similar = self._bands.is_similar(intersection, union)
        return candidate_ids[is_similar], (intersection / union)[is_similar]

    def connect(
        self, probe: int, candidate_ids: np.ndarray, labels: np.ndarray
    ) -> None:
        """Merge the component ``labels`` of ``probe`` and similar candidates, skipping pairs already connected."""
        batch_size = INITIAL_BATCH_SIZE
        while len(
            candidate_ids := candidate_ids[labels[candidate_ids] != labels[probe]]
        ):
            for match_id in self.verify(probe, candidate_ids[:batch_size])[0]:
                min_label, max_label = sorted((labels[probe], labels[match_id]))
                labels[labels == max_label] = min_label
            candidate_ids = candidate_ids[batch_size:]
            batch_size = 8 * batch_size
