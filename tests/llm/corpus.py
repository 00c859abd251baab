"""Synthetic texts for the corpus tests, and brute-force reference implementations of the exact operators."""

import random
import re
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.runtime import create_local_df

Texts = dict[int, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "two words",
    "\0 é 😀  ",
    "x" * 70_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "home",
        "start",
        "spans",
        "n_words",
        "digest",
        "count",
        "size",
        "position",
        "score",
    ),
    *(
        "words",
        "host",
        "band",
        "shard",
        "component_id",
        "n_removed",
        "ids",
        "keep",
        "a.b",
    ),
)


def generate_text(seed: int, word_count: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(word_count))


def apply_random_edits(text: str, seed: int, edit_count: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(edit_count):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [
            f"e{rng.randrange(6)}"
        ] * rng.randrange(2)
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, texts: Texts, *extra_rows: tuple) -> DataFrame:
    """Build a documents DataFrame with extra columns whose names conflict with those the operators use."""
    df = create_local_df(
        spark, [*texts.items(), *extra_rows], "doc_id long, text string"
    )
    return with_conflicting_columns(df.coalesce(3))


def split_words(
    text: str | None, lower: bool = False, pattern: bytes = rb"[^ \t-\r]+"
) -> list[bytes]:
    text_bytes = (text or "").encode()
    return re.findall(pattern, text_bytes.lower() if lower else text_bytes)


def sliding_windows(words: list, length: int) -> list[tuple]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def build_shingles(text: str | None, length: int) -> frozenset:
    words = split_words(text, lower=True)
    return frozenset(sliding_windows(words, min(length, len(words))) if words else ())


def find_similar_pairs(sets: dict, threshold: float) -> dict[tuple, float]:
    non_empty_keys = sorted(key for key, elements in sets.items() if elements)
    similarities = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(non_empty_keys, 2)
    }
    return {
        pair: float(similarity)
        for pair, similarity in similarities.items()
        if similarity >= Fraction(str(threshold))
    }


def find_connected_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for edge in edges:
        min_label, max_label = sorted(labels[node] for node in edge)
        labels = {
            node: min_label if label == max_label else label
            for node, label in labels.items()
        }
    return labels


def find_duplicate_word_positions(texts: Texts, window: int) -> dict[int, set[int]]:
    seen, duplicate_positions = set(), {}
    for doc_id in sorted(texts):
        ngrams = sliding_windows(split_words(texts[doc_id]), window)
        duplicate_positions[doc_id] = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)
    return duplicate_positions


def expand_spans(spans) -> set[int]:
    """Return the positions covered by the spans, which must be sorted, non-overlapping and non-adjacent."""
    assert all(previous[1] < current[0] for previous, current in zip(spans, spans[1:]))
    return {position for start, stop in spans for position in range(start, stop)}
