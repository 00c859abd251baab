"""Tests for license detection, using a brute-force comparison with every template as the reference."""

import re
import textwrap
from functools import cache
from itertools import pairwise

import pytest

from staylens.llm.license_templates import ALL_RIGHTS_RESERVED, standard_templates
from staylens.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import get_physical_plan, collect_sorted_tuples


@cache
def best_passage(text: str, wording: str) -> tuple[float, int]:
    """Return the Dice coefficient and shared bigram count of the best-matching word span in a single-sentence text."""
    text_bigrams, template_bigrams = (
        list(pairwise(re.findall("[a-z0-9]+", value.lower())))
        for value in (text, wording)
    )
    template_bigrams = set(template_bigrams)
    total_overlap = len(template_bigrams.intersection(text_bigrams))
    best = (
        2 * total_overlap / (len(set(text_bigrams)) + len(template_bigrams)),
        total_overlap,
    )
    for start in range(len(text_bigrams) if total_overlap else 0):
        seen, overlap = set(), 0
        for bigram in text_bigrams[start:]:
            overlap += bigram in template_bigrams and bigram not in seen
            seen.add(bigram)
            if bigram in template_bigrams:
                best = max(
                    best,
                    (
                        2
                        * overlap
                        / (
                            max(len(seen), len(template_bigrams))
                            + len(template_bigrams)
                        ),
                        overlap,
                    ),
                )
    return best


@pytest.mark.parametrize("shortest", [2, 31])
@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_size_and_long_bigram_pruning_preserves_all_matches(spark, threshold, shortest):
    lengths = [
        length
        for length in (2, 3, 5, 8, 13, 16, 17, 31, 34, 70, 200)
        if length >= shortest
    ]
    templates = [
        (f"L{length}", generate_text(length % 3, length)) for length in lengths
    ]
    texts = [
        apply_random_edits(generate_text(seed % 3, 3 + seed), seed, seed % 4)
        for seed in range(1, 260)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        passage_scores = {
            name: best_passage(text, template_text)
            for name, template_text in sorted(templates)
        }
        name = max(passage_scores, key=passage_scores.get)
        score, _ = passage_scores[name]
        expected.append(
            (doc_id, name, score) if score >= threshold else (doc_id, None, None)
        )
    result_df = scan_licenses(
        documents(spark, dict(enumerate(texts))),
        [*templates, ("none", "word")],
        threshold,
    )
    assert collect_sorted_tuples(result_df, "doc_id", "license", "dice") == expected


def test_detects_notices_and_full_license_texts_at_any_position(spark):
    full_texts = {
        name: template_text
        for name, template_text in sorted(
            standard_templates(), key=lambda template: len(template[1])
        )
    }
    customized_bsd3 = full_texts["BSD-3-Clause"].replace(
        "the copyright holder", "Example Ltd"
    )
    comment = textwrap.indent(textwrap.fill(customized_bsd3), " * ")
    expected = {
        f"{generate_text(1, 50_000)}\nRELEASED UNDER THE MIT LICENCE.\n{generate_text(2, 9)}": [
            "MIT"
        ],
        "Some words. Licensed under CC BY-NC 4.0. More words, and all of them in one line.": [
            "CC-BY-NC-4.0"
        ],
        "Licensed under CC BY 4.0\r\n(c) 2020 Example Ltd. All rights reserved.": [
            "CC-BY-4.0",
            ALL_RIGHTS_RESERVED,
        ],
        "This work is licensed under the GNU General Public License, version 3.": [
            "GPL-3.0"
        ],
        "// SPDX-License-Identifier: MPL-2.0\nint x;": ["MPL-2.0"],
        f"/*\n * Copyright Example Ltd\n *\n{comment}\n */\n{generate_text(3, 900)}": [
            "BSD-3-Clause"
        ],
        f"{textwrap.indent(full_texts['Apache-2.0'], '# ', lambda _: True)}\n\n{generate_text(4, 900)}": [
            "Apache-2.0"
        ],
        full_texts["BSD-2-Clause"]: ["BSD-2-Clause"],
        "The driving license was released under a new name, and all rights were explained.": [],
        **{text: [] for text in EDGE_CASE_TEXTS},
    }
    texts = dict(enumerate(expected))
    result_df = scan_licenses(
        documents(spark, texts, (None, "All rights reserved"), (1, texts[1]))
    )
    actual = [
        (row.doc_id, [match.license for match in row.licenses])
        for row in sorted(result_df.collect())
    ]
    assert actual == list(enumerate(expected.values()))
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_physical_plan(result_df)
    )


def test_detects_licenses_across_paragraphs_and_within_sentences(spark):
    full_texts = dict(
        sorted(standard_templates(), key=lambda template: len(template[1]))
    )
    bsd2, bsd3 = (
        re.sub(
            r" (?=\d\. |THIS SOFTWARE IS)", "\n\n", " ".join(full_texts[name].split())
        )
        for name in ("BSD-2-Clause", "BSD-3-Clause")
    )
    # These documents and the license modifications in them are synthetic test data.
    customized_bsd3 = bsd3.replace("the copyright holder", "Example Ltd")
    interrupted_bsd2 = bsd2.replace("\n\nTHIS", "\n\nAll rights reserved.\n\nTHIS")
    exact_matches = {
        **{
            f"{generate_text(1, word_count)}\n\n{bsd3}\n\n{generate_text(2, 2000)}": [
                "BSD-3-Clause"
            ]
            for word_count in range(0, 2000, 130)
        },
        f"{generate_text(1, 300)}\n\n{bsd2}\n\n{generate_text(2, 300)}": [
            "BSD-2-Clause"
        ],
        "The code of this small project is released under the MIT License for all to use.": [
            "MIT"
        ],
        f"{generate_text(1, 900)} licensed under CC BY-NC-SA 4.0 {generate_text(2, 900)}": [
            "CC-BY-NC-SA-4.0"
        ],
        "This work is licensed under the GNU General Public License,\nversion 3.": [
            "GPL-3.0"
        ],
        "Released under the MIT License. " * 300: ["MIT"],
    }
    expected = exact_matches | {
        f"{bsd2}\n\n{customized_bsd3}\n\n{generate_text(2, 300)}": [
            "BSD-2-Clause",
            "BSD-3-Clause",
        ],
        f"{interrupted_bsd2}\n\n{generate_text(2, 300)}": [
            ALL_RIGHTS_RESERVED,
            "BSD-2-Clause",
        ],
        f"{generate_text(1, 300)}\n\n{bsd2.partition('HOWEVER')[0]}\n\n{generate_text(2, 300)}": [
            "BSD-2-Clause"
        ],
        "We were told that this work is licensed under the terms which both sides agreed on.": [],
    }
    rows = sorted(scan_licenses(documents(spark, dict(enumerate(expected)))).collect())
    assert [[match.license for match in row.licenses] for row in rows] == list(
        expected.values()
    )
    assert {row.dice for row in rows[: len(exact_matches)]} == {1}
