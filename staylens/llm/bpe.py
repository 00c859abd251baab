"""Byte-level BPE encoding and decoding in linear time.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *compatible*: encoding the
pair's bytes in isolation yields the same two tokens (Berglund and van der Merwe, 2023). The encoder therefore never
runs the merge loop over a text. It greedily picks the longest token compatible with the previous one and backtracks
when there is none. Only one compatible sequence can reach a position, so each is backtracked from at most once.
"""

import base64
from collections.abc import Callable, Hashable, Mapping
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.arrays import lengths_to_offsets
from staylens.llm.batches import Columns, map_slices, iter_slices
from staylens.runtime import ship_package

# Standard pre-tokenization pattern. Byte-level BPE encodes each matched piece independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MEMO_ENTRIES = 2**18
MAX_CACHED_PIECE_LENGTH = 64
TOKEN_ID_DTYPE = np.dtype("<i4")


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file. Each line holds a base64-encoded token and its rank, which is also its id."""
    fields = content.split()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[0::2], fields[1::2], strict=True)
    }


class _BoundedCache(dict):
    """Memoizes a function for short keys. Evicts the newer half when full, since frequent keys tend to appear early."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key: Hashable):
        value = self._compute(key)
        if len(self) >= MEMO_ENTRIES:
            for _ in range(MEMO_ENTRIES // 2):
                self.popitem()
        if len(key) <= MAX_CACHED_PIECE_LENGTH:
            self[key] = value
        return value


class Tokenizer:
    """BPE tokenizer for the ``ranks`` vocabulary, without special tokens. Bytes are stored as Latin-1 strings."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern may not have capturing groups")

    def __getstate__(self) -> dict:
        """Pickle only the ranks and pattern. Each worker builds its own automaton and caches."""
        return {"_ranks": self._ranks, "_pattern": self._pattern}

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(
            b"".join(map(self._encoded.__getitem__, self._pattern.findall(text))),
            TOKEN_ID_DTYPE,
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes. Returns null for a null list or one containing a null or unknown id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    @cached_property
    def _tokens(self) -> pa.BinaryArray:
        """Token bytes indexed by id, with a trailing null for unknown ids."""
        id_to_token = {
            rank: token.encode("latin-1") for token, rank in self._ranks.items()
        }
        return pa.array(map(id_to_token.get, range(max(id_to_token) + 2)), pa.binary())

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token in self._ranks:
            automaton.add_word(token, token)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _encoded(self) -> Mapping[str, bytes]:
        return _BoundedCache(self._encode_piece)

    @cached_property
    def _compatible(self) -> Mapping[tuple[str, str], bool]:
        return _BoundedCache(self._stay_apart)

    def _encode_piece(self, piece: str) -> bytes:
        byte_chars = piece if piece.isascii() else piece.encode().decode("latin-1")
        tokens = (
            [byte_chars] if byte_chars in self._ranks else self._backtrack(byte_chars)
        )
        return b"".join(
            [
                self._ranks[token].to_bytes(TOKEN_ID_DTYPE.itemsize, "little")
                for token in tokens
            ]
        )

    def _backtrack(self, byte_chars: str) -> list[str]:
        candidates: list[list[str]] = [[] for _ in byte_chars]
        for end_pos, token in self._automaton.iter(byte_chars):
            candidates[end_pos + 1 - len(token)].append(token)
        tokens = [""]
        pos = 0
        compatible = self._compatible
        while pos < len(byte_chars):
            if not candidates[pos]:
                pos -= len(tokens.pop())
                continue
            longest = candidates[pos].pop()
            if compatible[tokens[-1], longest]:
                tokens.append(longest)
                pos += len(longest)
        return tokens[1:]

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Return whether BPE merges (lowest rank first, leftmost on ties) on the pair's bytes reproduce the pair.

        The start of a piece is treated as an empty token, which rules out first tokens that merges cannot produce.
        """
        get_rank = self._ranks.get
        parts = list("".join(pair))
        boundary = len(pair[0]) - 1
        ranks = [
            get_rank(left + right, np.inf) for left, right in zip(parts, parts[1:])
        ]
        while (min_rank := min(ranks, default=np.inf)) != np.inf:
            pos = ranks.index(min_rank)
            if pos == boundary:
                return False
            boundary -= pos < boundary
            parts[pos] += parts.pop(pos + 1)
            del ranks[pos]
            for i in range(max(pos - 1, 0), min(pos + 1, len(ranks))):
                ranks[i] = get_rank(parts[i] + parts[i + 1], np.inf)
        return len(parts) == 1 + bool(pair[0])


def encode(
    rows: DataFrame, tokenizer: Tokenizer, text: str = "text", ids: str = "ids"
) -> DataFrame:
    """Tokenize the ``text`` column into an ``ids`` column. Requires no shuffle and supports streaming DataFrames.

    Null or empty text yields an empty array, invalid UTF-8 is replaced with U+FFFD, and text is never truncated.
    All rows are kept, including duplicates. Other columns are preserved, but an existing ``ids`` column is overwritten.
    """
    tokenizer_bc = _broadcast_tokenizer(rows, tokenizer)

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        encoded = [
            tokenizer_bc.value.encode((raw.as_py() or b"").decode(errors="replace"))
            for raw in texts
        ]
        return pa.array(encoded, pa.list_(pa.int32()))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it inside every Python UDF that consumes the ids.
    return rows.withColumn(
        ids, token_ids.asNondeterministic()(F.col(text).cast("binary"))
    )


def decode(
    rows: DataFrame, tokenizer: Tokenizer, ids: str = "ids", output_col: str = "decoded"
) -> DataFrame:
    """Decode the ``ids`` column to bytes in ``output_col``. The bytes may end in an incomplete UTF-8 character.

    An empty list yields empty bytes. A null list, or one containing a null or unknown id, yields null. All rows are
    kept, including duplicates. Other columns are preserved, but an existing ``output_col`` is overwritten.
    """
    tokenizer_bc = _broadcast_tokenizer(rows, tokenizer)

    @F.arrow_udf("binary")
    def token_bytes(id_lists: pa.Array) -> pa.Array:
        return pa.chunked_array(
            map(tokenizer_bc.value.decode, iter_slices(id_lists)), pa.binary()
        ).combine_chunks()

    return rows.withColumn(output_col, token_bytes(ids))


def round_trip(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one pass, for jobs that verify the tokens they write.

    Returns ``doc_id``, ``ids``, ``packed_ids`` (little-endian int32), the ``decoded`` bytes and ``decodes_exactly``
    (false only for invalid UTF-8) for every row. Null text is treated as empty, and other columns are ignored.
    """
    tokenizer_bc = _broadcast_tokenizer(docs_df, tokenizer)

    def encode_and_decode(rows: pa.RecordBatch) -> Columns:
        texts = rows["text"].fill_null(b"")
        encoded = [
            tokenizer_bc.value.encode(raw.decode(errors="replace"))
            for raw in texts.to_pylist()
        ]
        ids = pa.array(encoded, pa.list_(pa.int32()))
        decoded = tokenizer_bc.value.decode(ids)
        return (
            rows["doc_id"],
            ids,
            [token_ids.tobytes() for token_ids in encoded],
            decoded,
            pc.equal(decoded, texts),
        )

    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary")
    )
    schema = "doc_id long, ids array<int>, packed_ids binary, decoded binary, decodes_exactly boolean"
    return map_slices(texts_df, encode_and_decode, schema)


def _broadcast_tokenizer(rows: DataFrame, tokenizer: Tokenizer) -> Broadcast:
    """Broadcast the tokenizer so that each worker reuses it and its caches across tasks."""
    ship_package(rows.sparkSession)
    return rows.sparkSession.sparkContext.broadcast(tokenizer)
