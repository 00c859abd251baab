"""Tests for word tokenization, shingling and winnowing fingerprints against their reference definitions."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from staylens.llm import batches
from staylens.llm.words import (
    ALPHANUMERIC_LOWER,
    WHITESPACE_DELIMITED,
    WHITESPACE_DELIMITED_LOWER,
    Words,
    ngram_length,
)
from tests.llm.corpus import generate_text, build_shingles, split_words

TEXT_FRAGMENTS = st.sampled_from(
    [
        "a",
        "A",
        "b",
        "abcdefgh",
        "é",
        "\0",
        "_",
        ".",
        "7",
        " ",
        " ",
        "\n",
        "\x0b",
        "\x1c",
        " ",
    ]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=40).map("".join),
    min_size=1,
    max_size=6,
)


def encode_texts(texts):
    return [text and text.encode() for text in texts]


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_matches_regex_without_hash_collisions(texts):
    rules = {
        WHITESPACE_DELIMITED: (False, rb"[^ \t-\r]+"),
        ALPHANUMERIC_LOWER: (True, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    }
    for rule, split_args in rules.items():
        words, expected = Words(encode_texts(texts), rule), [
            split_words(text, *split_args) for text in texts
        ]
        actual = [words.passage(i, i + 1) for i in range(words.bounds[-1])]
        assert (words.counts.tolist(), actual) == (
            list(map(len, expected)),
            sum(expected, []),
        )
        assert (
            len(set(actual))
            == len(set(words.hashes))
            == len(set(zip(actual, words.hashes)))
        )


@settings(deadline=None)
@given(TEXTS)
def test_term_counts_include_words_and_proper_prefixes(texts):
    words = [
        (i, word)
        for i, text in enumerate(texts)
        for word in split_words(text, True, rb"[a-z0-9\x80-\xFF]+")
    ]
    (text_indices, _, counts), *prefix_counts = Words(
        encode_texts(texts), ALPHANUMERIC_LOWER
    ).term_counts(range(1, 8))
    assert sorted(zip(text_indices, counts)) == sorted(
        (i, count) for (i, _), count in Counter(words).items()
    )
    for length, (text_indices, prefixes, counts) in enumerate(prefix_counts, start=1):
        expected = Counter(
            (i, int.from_bytes(word[:length]))
            for i, word in words
            if len(word) > length
        )
        assert list(
            zip(zip(text_indices.tolist(), prefixes.tolist()), counts.tolist())
        ) == sorted(expected.items())


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(texts, shingle_size):
    hashes, bounds = Words(
        encode_texts(texts), WHITESPACE_DELIMITED_LOWER
    ).shingle_sets(shingle_size)
    hashed = list(map(set, np.split(hashes, bounds[1:-1])))
    expected = [build_shingles(text, shingle_size) for text in texts]
    assert np.diff(bounds).tolist() == list(map(len, expected))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("ab", max_size=60).map(" ".join), min_size=1, max_size=5),
    st.integers(1, 13),
)
def test_identical_windows_select_the_same_fingerprint(texts, window_size):
    words = Words(encode_texts(texts), WHITESPACE_DELIMITED)
    fingerprints = {}
    starts, positions, hashes = words.winnow(window_size)
    assert len(starts) == sum(
        max(len(text.split()) - window_size + 1, 0) for text in texts
    )
    for start, position, ngram_hash in zip(starts, positions, hashes):
        assert start <= position <= start + window_size - ngram_length(window_size)
        assert fingerprints.setdefault(
            words.passage(start, start + window_size), (position - start, ngram_hash)
        ) == (position - start, ngram_hash)


def test_winnowing_density_is_about_two_sevenths():
    _, positions, _ = Words(
        [generate_text(0, 20_000).encode()], WHITESPACE_DELIMITED
    ).winnow(13)
    assert 0.27 < len(set(positions)) / 20_000 < 0.3


def test_slice_size_is_bounded_except_for_single_oversized_rows():
    texts = ["x" * 30] * 20 + ["y" * 999] + [None] * 5
    slices = list(batches.iter_slices(pa.array(texts), 100))
    assert sum((chunk.to_pylist() for chunk in slices), []) == texts
    assert all(chunk.nbytes <= 150 or len(chunk) == 1 for chunk in slices)
