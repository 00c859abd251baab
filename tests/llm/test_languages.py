"""Tests for language identification on synthetic languages, with Viterbi decoding checked by exhaustive search."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from staylens.llm.arrays import lengths_to_offsets
from staylens.llm.languages import LanguageModel, viterbi
from staylens.runtime import create_local_df
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import collect_sorted_tuples

SYLLABLES = {
    "north": "th er on an ing st wh ed".split(),
    "south": "la que mi to es ción ra do".split(),
    "east": "ко на ст пр ли ов да же".split(),
    "isles": "の は か 日 本 語 し て".split(),
}


def generate_language_text(lang: str, word_count: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(word_count)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_language_text(lang, 300, seed))
        for lang in SYLLABLES
        for seed in range(1, 6)
    ]
    rows += [
        ("north", None),
        ("north", ""),
        (None, generate_language_text("east", 9000)),
    ]
    return LanguageModel.fit(
        with_conflicting_columns(
            create_local_df(spark, rows, "lang string, text string").coalesce(2)
        )
    )


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets(rng.integers(0, 7, 60))
    scores = rng.integers(-4, 1, (3, offsets[-1])).astype(np.float32)
    for doc_start, doc_end, path in zip(
        offsets, offsets[1:], viterbi(scores, offsets, 2.0)
    ):
        decoded_states = [
            state for start, end, state in path for _ in range(start, end)
        ]
        paths = [decoded_states, *product(range(3), repeat=doc_end - doc_start)]
        path_scores = [
            sum(
                scores[state, word]
                for state, word in zip(states, range(doc_start, doc_end), strict=True)
            )
            - 2 * sum(previous != current for previous, current in pairwise(states))
            for states in paths
        ]
        assert path_scores[0] == max(path_scores)


def test_segments_mixed_text_at_language_boundaries(spark, model):
    segments = [
        ("south", generate_language_text("south", 15)),
        ("north", generate_language_text("north", 60).upper()),
        ("east", "да"),
        ("isles", "日本の"),
    ]
    loanword_text = f"{generate_language_text('north', 20)} la {generate_language_text('north', 20)}"
    mixed_text = "😀 1. " + " - ".join(segment for _, segment in segments) + "!"
    mixed_row, loanword_row = sorted(
        model.identify(documents(spark, {1: mixed_text, 2: loanword_text})).collect()
    )
    assert [
        (span.lang, mixed_text[span.start : span.stop]) for span in mixed_row.spans
    ] == segments
    assert mixed_row.lang_pred == "north" and 0.6 < mixed_row.score < 0.85
    assert loanword_row.spans == [
        (0, len(loanword_text), "north")
    ] and loanword_row.score == pytest.approx(1)


def test_assigns_language_labels_to_edge_case_texts(spark, model):
    texts = {
        1: None,
        2: "",
        3: "12 ½ ́ 😀 …",
        4: "αβγ",
        5: generate_language_text("south", 40_000),
        6: "же" * 50_000,
    }
    result_df = model.identify(documents(spark, texts, (None, "же"), (2, "")))
    assert collect_sorted_tuples(result_df, "doc_id", "lang_pred", "score") == [
        (None, "east", 1.0),
        *((doc_id, "und", 0.0) for doc_id in (1, 2, 2, 3)),
        (4, "north", 0.25),
        (5, "south", 1.0),
        (6, "east", 1.0),
    ]


def test_labels_are_independent_of_batching(model):
    texts = [text.encode() for text in ("an", "la", "", "es ed", "7")]
    assert list(model.label(texts, 12.0)) == [
        next(model.label([text], 12.0)) for text in texts
    ]


def test_language_is_undetermined_without_training_data(spark):
    untrained_model = LanguageModel.fit(
        create_local_df(spark, [], "lang string, text string")
    )
    assert collect_sorted_tuples(
        untrained_model.identify(documents(spark, {1: "words"}))
    ) == [(1, "und", 0.0, [])]
