"""Tests for substring deduplication against a brute-force reference that tracks all previously seen windows."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staylens.llm import substrings
from staylens.llm.rlz import ReferenceBlock, build_suffix_array
from staylens.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    expand_spans,
    documents,
    apply_random_edits,
    generate_text,
    find_duplicate_word_positions,
    sliding_windows,
    split_words,
)
from tests.support import override_hot_key_threshold, collect_sorted_tuples

WORDS = st.lists(st.sampled_from([b"a", b"a", b"b", b"c"]), min_size=1, max_size=40)


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=50))
def test_suffix_array_matches_naive_sort(codes):
    assert build_suffix_array(np.array(codes)).tolist() == sorted(
        range(len(codes)), key=lambda start: codes[start:]
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(WORDS, min_size=1, max_size=3), WORDS, st.integers(1, 6))
def test_parse_correctly_classifies_each_window_once(passages, words, window_size):
    reference_windows = {
        window
        for passage in passages
        for window in sliding_windows(passage, window_size)
    }
    spans = ReferenceBlock(passages).parse(words, window_size)
    actual = [
        (offset, is_match)
        for start, stop, is_match in spans
        for offset in range(start, stop - window_size + 1)
    ]
    assert actual == [
        (offset, window in reference_windows)
        for offset, window in enumerate(sliding_windows(words, window_size))
    ]


def test_parse_returns_one_factor_for_duplicate_and_matches_across_factors():
    long_passage = generate_text(1, 3000).encode().split()
    assert list(ReferenceBlock([long_passage]).parse(long_passage, 13)) == [
        (0, 3000, True)
    ]
    block = ReferenceBlock([b"a b".split(), b"b c d".split()])
    assert list(block.parse(b"a b c d".split(), 3)) == [(0, 3, False), (1, 4, True)]


def test_hot_seed_key_is_emitted_once_per_task():
    seeds = np.zeros(500, substrings._SEED_DTYPE)
    seeds["key"], seeds["doc_id"] = 7, np.arange(500, 0, -1)
    salted = substrings._salt_hot_seeds(seeds)
    assert salted[salted["key"] == 7][["doc_id", "is_open"]].tolist() == [(1, True)]


@pytest.mark.parametrize(("window", "piece_rows"), [(13, 100_000), (5, 30)])
def test_removed_words_match_brute_force(spark, window, piece_rows):
    original = generate_text(1, 120)
    shared_line = generate_text(2, 9)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(3, 60_000),
        apply_random_edits(generate_text(3, 60_000), 0, 20),
        "la " * 3000,
        "la\n" * 50,
    ]
    texts += [apply_random_edits(original, seed, seed % 5) for seed in range(1, 80)]
    texts += [apply_random_edits(generate_text(4, 60), seed, 2) for seed in range(7)]
    texts += [
        f"{generate_text(seed, 6, 2)}\n{shared_line}  {generate_text(-seed, 6, 2)}"
        for seed in range(60)
    ]
    texts += [generate_text(seed, 200, 2) for seed in range(20)]
    texts = {(i * 7919) % 1009 - 500 << 40: text for i, text in enumerate(texts)}
    with override_hot_key_threshold(spark, piece_rows):
        result = remove_repeated_passages(
            documents(spark, texts).repartition(5, "doc_id"), window
        ).collect()

    expected = find_duplicate_word_positions(texts, window)
    assert sorted(row.doc_id for row in result) == sorted(texts)
    for row in result:
        words, removed = split_words(texts[row.doc_id]), expected[row.doc_id]
        assert (row.n_words, row.n_removed, expand_spans(row.spans)) == (
            len(words),
            len(removed),
            removed,
        )
        assert split_words(row.text) == [
            word for position, word in enumerate(words) if position not in removed
        ]
        assert removed or row.text == texts[row.doc_id]


def test_preserves_whitespace_and_deduplicates_doc_ids(spark):
    texts = {1: "a b c a b c", 2: " x\n\na\tb  c\ny ", 3: "z"}
    docs_df = documents(spark, texts, (1, "a b c a b c"), (3, "a b c"), (None, "a b c"))
    actual = collect_sorted_tuples(
        remove_repeated_passages(docs_df, 3), "doc_id", "text"
    )
    assert actual == [(1, "a b c a b c"), (2, " x\n\ny "), (3, "z")]
