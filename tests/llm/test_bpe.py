"""Tests for the backtracking BPE encoder, using tiktoken's merge loop as the reference."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from staylens.llm import bpe
from staylens.runtime import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import get_physical_plan, collect_sorted_tuples

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tokenizer_and_reference(
    ranks: dict[bytes, int],
) -> tuple[bpe.Tokenizer, tiktoken.Encoding]:
    reference = tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return bpe.Tokenizer(ranks), reference


@pytest.fixture(
    scope="module", params=["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"]
)
def encoders(request):
    return make_tokenizer_and_reference(
        bpe.parse_ranks(Path(os.environ["TOKENIZER_DIR"], request.param).read_bytes())
    )


@settings(deadline=None, max_examples=300)
@given(
    st.text(st.characters(exclude_categories=["Cs", "Cn"]))
    | st.text("aeinst' \n\t0.é中😀\x1c\x85", max_size=80)
)
def test_encoding_matches_tiktoken_and_round_trips(encoders, text):
    tokenizer, reference = encoders
    ids = tokenizer.encode(text).tolist()
    assert ids == reference.encode_ordinary(text)
    assert tokenizer.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        text.encode()
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.text("ab", max_size=60),
)
def test_encoding_matches_tiktoken_with_arbitrary_ranks_and_unreachable_tokens(
    tokens, text
):
    tokenizer, reference = make_tokenizer_and_reference(
        SINGLE_BYTE_RANKS
        | {token.encode(): 256 + rank for rank, token in enumerate(tokens)}
    )
    assert tokenizer.encode(text).tolist() == reference.encode_ordinary(text)


def test_full_cache_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(bpe, "MEMO_ENTRIES", 8)
    text = generate_text(0, 2000, 10**9)
    assert encoders[0].encode(text).tolist() == encoders[1].encode_ordinary(text)


def test_dataframe_round_trips_with_edge_case_rows(spark, encoders):
    tokenizer, reference = encoders
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "<|endoftext|>",
                "ab" * 20_000,
                " " * 9000 + "x",
                generate_text(1, 50_000),
            ]
        )
    )
    docs_df = documents(spark, texts, (None, "no id"), (3, "one"))
    rows = bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert (row.ids, row.decoded) == (
            reference.encode_ordinary(row.text or ""),
            (row.text or "").encode(),
        )
        assert row["a.b"] == "clash"
    single_pass_rows = (
        bpe.round_trip(docs_df, tokenizer)
        .select("doc_id", "ids", "decoded", "decodes_exactly")
        .collect()
    )
    assert single_pass_rows == [
        (row.doc_id, row.ids, row.decoded, True) for row in rows
    ]


def test_encode_udf_appears_once_in_physical_plan(spark):
    tokenizer = bpe.Tokenizer(SINGLE_BYTE_RANKS)
    decoded_df = bpe.decode(
        bpe.encode(documents(spark, {1: "a"}), tokenizer), tokenizer
    )
    assert get_physical_plan(decoded_df).count("token_ids(") == 1


def test_invalid_utf8_is_replaced_and_unknown_ids_decode_to_null(spark):
    tokenizer = bpe.Tokenizer(SINGLE_BYTE_RANKS)
    # The text is deliberately invalid UTF-8.
    encoded_df = bpe.encode(spark.sql("SELECT string(X'61FF') AS text"), tokenizer)
    assert collect_sorted_tuples(encoded_df, "ids") == [(list("a�".encode()),)]
    ids_df = create_local_df(
        spark,
        [(None,), ([],), ([195],), ([97, 256],), ([-1],), ([97, None],)],
        "ids array<int>",
    )
    assert [row.decoded for row in bpe.decode(ids_df, tokenizer).collect()] == [
        None,
        b"",
        b"\xc3",
        None,
        None,
        None,
    ]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256"):
        bpe.Tokenizer({b"a": 0})
