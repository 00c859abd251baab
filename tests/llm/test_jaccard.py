"""Tests for the Jaccard similarity join, using a brute-force all-pairs comparison as the reference."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staylens.llm import pigeonhole
from staylens.llm.arrays import mix64
from staylens.llm.components import connected_components
from staylens.llm.jaccard import JaccardJoin
from staylens.llm.pigeonhole import SegmentIndex, SizeBands, allocate
from staylens.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    apply_random_edits,
    generate_text,
    build_shingles,
    find_similar_pairs,
)
from tests.support import collect_sorted_tuples


def generate_similar_sets(seed: int, size: int) -> list[set[int]]:
    rng = random.Random(seed)
    diffs = (
        set(rng.sample(range(1, 2 * size + 1), rng.randrange(size // 4 + 2)))
        for _ in range(25)
    )
    return sorted((set(range(size)) ^ diff for diff in diffs), key=len)


def build_index(sets: list[set[int]], threshold: float) -> SegmentIndex:
    return SegmentIndex(
        [mix64(np.array(list(elements))) for elements in sets], SizeBands(threshold)
    )


def find_verified_pairs(index: SegmentIndex) -> list[tuple]:
    return sorted(
        (match, probe)
        for probe, candidates in index.candidates()
        for match in index.verify(probe, candidates)[0]
    )


@settings(deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 150),
    st.sampled_from([0.3, 0.5, 0.8, 0.85, 1.0]),
)
def test_index_finds_every_similar_pair_once(seed, size, threshold):
    sets = generate_similar_sets(seed, size)
    assert find_verified_pairs(build_index(sets, threshold)) == sorted(
        find_similar_pairs(dict(enumerate(sets)), threshold)
    )


def test_one_deletion_neighbourhoods_alone_find_every_pair(monkeypatch):
    def allocate_two_per_segment(exact_match_costs, _, total):
        return np.bincount(np.arange(total) // 2, minlength=len(exact_match_costs))

    monkeypatch.setattr(pigeonhole, "allocate", allocate_two_per_segment)
    for seed in range(40):
        sets = generate_similar_sets(seed, 10 + seed)
        assert find_verified_pairs(build_index(sets, 0.8)) == sorted(
            find_similar_pairs(dict(enumerate(sets)), 0.8)
        )


def test_allocation_skips_expensive_segments():
    assert allocate(
        np.array([900, 0, 1, 900]), np.array([0, 2, 500, 900]), 3
    ).tolist() == [0, 2, 1, 0]


def test_shared_boilerplate_generates_few_candidates():
    sets = [
        set(range(150)) | set(range(1000 * i, 1000 * i + 100)) for i in range(1, 201)
    ]
    assert (
        sum(len(candidates) for _, candidates in build_index(sets, 0.8).candidates())
        < 200
    )


@pytest.mark.parametrize(
    ("length", "threshold", "stripe_sets"), [(4, 0.85, 512), (5, 0.8, 6)]
)
def test_pairs_and_components_match_brute_force(spark, length, threshold, stripe_sets):
    chain_words = generate_text(5, 260).split()
    boilerplate = generate_text(6, 70)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(3, 60_000),
        apply_random_edits(generate_text(3, 60_000), 0, 300),
        "La " * 500,
        "lA\n" * 9,
    ]
    texts += [
        apply_random_edits(generate_text(1, 90), seed, seed % 7) for seed in range(70)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 160, 6)]
    texts += [
        " ".join(chain_words[: length - 1 + size])
        for size in (15, 16, 17, 20, 34, 40, 50)
    ]
    texts += [f"{boilerplate} {generate_text(seed, seed)}" for seed in range(4, 30)]
    texts = {(i * 7919) % 1009 - 500 << 40: text for i, text in enumerate(texts)}
    docs_df = documents(spark, texts, (None, "one"), *list(texts.items())[:30])
    join = JaccardJoin(docs_df, length, threshold, stripe_sets)

    shingle_sets = {
        doc_id: build_shingles(text, length) for doc_id, text in sorted(texts.items())
    }
    similar_pairs = find_similar_pairs(shingle_sets, threshold)
    labels = find_connected_components(shingle_sets, similar_pairs)
    assert threshold in similar_pairs.values()
    assert collect_sorted_tuples(join.components()) == [
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id]) for doc_id in shingle_sets
    ]

    representatives = {
        shingles: doc_id
        for doc_id, shingles in reversed(shingle_sets.items())
        if shingles
    }
    expected_members = [
        (doc_id, representatives.get(shingles, doc_id))
        for doc_id, shingles in shingle_sets.items()
    ]
    assert (
        collect_sorted_tuples(join.members(), "doc_id", "representative")
        == expected_members
    )
    assert collect_sorted_tuples(join.pairs()) == [
        (*pair, similarity)
        for pair, similarity in similar_pairs.items()
        if set(pair) <= set(representatives.values())
    ]


def test_connected_components_on_long_path_and_star_graphs(spark):
    shuffled = random.Random(0).sample(range(100, 160), 60)
    edges = [
        *zip(range(40), range(1, 41)),
        *zip(shuffled, shuffled[1:]),
        *((999, leaf) for leaf in range(900, 950)),
    ]
    edges += [(7, 7), (500, 500), (1, 0)]
    labels = find_connected_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        create_local_df(spark, edges, "a long, b long")
    )
    assert collect_sorted_tuples(components_df) == sorted(
        (node, label) for node, label in labels.items() if node != label
    )


def test_rejects_invalid_parameters(spark):
    for length, threshold in ((0, 0.8), (5, 0), (5, 1.1)):
        with pytest.raises(ValueError):
            JaccardJoin(documents(spark, {}), length, threshold)
