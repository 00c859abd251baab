"""Tests comparing winnowing-based decontamination with an exhaustive n-gram search."""

import pytest

from staylens.llm import decontamination
from staylens.llm.decontamination import find_contamination
from staylens.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    expand_spans,
    documents,
    apply_random_edits,
    generate_text,
    sliding_windows,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_tuples


def tokenize(text: str | None) -> list[bytes]:
    return split_words(text, lower=True, pattern=rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_local_df(spark, items, "item_id long, text string").coalesce(2)
    )


def find_expected_matches(
    text: str | None, items: list[tuple], window: int
) -> tuple[set[int], list[str]]:
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        ngram_size = min(window, len(tokenize(item_text)))
        item_ngrams = set(sliding_windows(tokenize(item_text), ngram_size)) - {()}
        for start, ngram in enumerate(sliding_windows(words, ngram_size)):
            if ngram in item_ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return matched_positions, sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize(("window", "bitmap_bits"), [(10, 2**28), (7, 64)])
def test_contamination_matches_exhaustive_search(
    spark, monkeypatch, window, bitmap_bits
):
    monkeypatch.setattr(decontamination, "MAX_BITMAP_BITS", bitmap_bits)
    question = generate_text(1, 40)
    items = [
        (9, question),
        (10, question),
        (9, generate_text(2, 9)),
        (3, "One"),
        (4, "É, b"),
        (None, generate_text(3, 12)),
    ]
    items += [
        (5, None),
        (6, "?!"),
        (7, "la " * 30),
        (8, generate_text(4, 30, 2)),
        (8, generate_text(4, 30, 2)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "é b",
        "É_B",
        generate_text(2, 8),
        generate_text(2, 20),
        generate_text(3, 12),
        "la, " * 2000,
        question.upper(),
    ]
    texts += [f"{generate_text(7, 20_000)} {question.replace(' ', '.-')}"]
    texts += [
        f"x {' '.join(question.split()[start : start + 6 + start % 6])} y"
        for start in range(36)
    ]
    texts += [apply_random_edits(question, seed, 3) for seed in range(15)] + [
        generate_text(seed, 150, 2) for seed in range(15)
    ]
    texts = dict(enumerate(texts))
    docs_df = documents(spark, texts, (None, question), (3, "one"))
    rows = find_contamination(
        docs_df, make_benchmark_df(spark, items), window
    ).collect()

    assert sorted(row.doc_id for row in rows) == sorted([*texts, 3])
    for row in rows:
        positions, item_ids = find_expected_matches(texts[row.doc_id], items, window)
        assert (expand_spans(row.spans), row.n_hit, row.item_ids, row.contaminated) == (
            positions,
            len(positions),
            item_ids,
            bool(positions),
        )
        assert row.n_words == len(tokenize(texts[row.doc_id]))


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        documents(spark, {1: "some words"}), make_benchmark_df(spark, [])
    )
    assert collect_sorted_tuples(result_df) == [(1, 2, 0, [], [], False)]
