"""Relative Lempel-Ziv parsing of a sequence of words against one reference block (Kuruppu et al., 2010)."""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from staylens.llm.arrays import run_start_mask

# Words are encoded as big-endian integer ids, so bytewise comparison is equivalent to comparing id sequences.
_CODE_DTYPE = np.dtype(">u4")
_CODE_BYTES = _CODE_DTYPE.itemsize
_PASSAGE_END, _UNKNOWN_WORD, _FIRST_WORD = range(3)
_INITIAL_LOOKAHEAD = 64


def build_suffix_array(codes: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order, using prefix doubling."""
    sort_keys = codes.astype(np.int64)
    prefix_length = 1
    while True:
        order = np.argsort(sort_keys)
        is_run_start = run_start_mask(sort_keys[order])
        if is_run_start.all():
            return order
        rank = np.empty_like(sort_keys)
        rank[order] = np.cumsum(is_run_start)
        sort_keys = rank * (len(rank) + 1)
        sort_keys[:-prefix_length] += rank[prefix_length:]
        prefix_length *= 2


class ReferenceBlock:
    """Reference passages indexed by a single suffix array. Matches never cross passage boundaries."""

    def __init__(self, passages: Iterable[Sequence[bytes]]):
        vocabulary: dict[bytes, int] = {}
        codes = []
        for words in passages:
            codes += [
                vocabulary.setdefault(word, len(vocabulary) + _FIRST_WORD)
                for word in words
            ]
            codes.append(_PASSAGE_END)
        encoded = np.array(codes, _CODE_DTYPE)
        self._numbers = vocabulary
        self._text = encoded.tobytes()
        self._suffixes = (build_suffix_array(encoded) * _CODE_BYTES).tolist()

    def parse(
        self, words: Sequence[bytes], window: int
    ) -> Iterator[tuple[int, int, bool]]:
        """Yield (start, stop, found in the block) spans that together cover every sliding window of ``words``.

        Each greedy longest factor resolves all the windows it contains at once. A window that crosses the end of a
        factor may still occur elsewhere in the block, so those windows are looked up individually.
        """
        encoded = np.array(
            [self._numbers.get(word, _UNKNOWN_WORD) for word in words], _CODE_DTYPE
        ).tobytes()
        start, window_count = 0, len(words) - window + 1
        while start < window_count:
            length = (
                self._factor_length(encoded, start)
                if words[start] in self._numbers
                else 0
            )
            if length >= window:
                yield start, start + length, True
            else:
                yield start, start + window, False
            for window_start in range(
                start + max(length - window, 0) + 1, min(start + length, window_count)
            ):
                yield window_start, window_start + window, self._match(
                    encoded, window_start, window
                ) == window
            start += max(length, 1)

    def _factor_length(self, encoded: bytes, start: int) -> int:
        """Return the longest match length at ``start``. The lookahead grows on demand, so cost scales with length."""
        lookahead = _INITIAL_LOOKAHEAD
        while (length := self._match(encoded, start, lookahead)) == lookahead:
            lookahead *= 8
        return length

    def _match(self, encoded: bytes, start: int, limit: int) -> int:
        """Return how many consecutive words from ``start`` match somewhere in the block, up to ``limit``."""
        reference = self._text
        query = encoded[start * _CODE_BYTES : (start + limit) * _CODE_BYTES]
        query_size, longest_match = len(query), 0
        pos = bisect_left(
            self._suffixes,
            query,
            key=lambda offset: reference[offset : offset + query_size],
        )
        for offset in self._suffixes[max(pos - 1, 0) : pos + 1]:
            candidate = reference[offset : offset + query_size]
            diff_bits = int.from_bytes(candidate) ^ int.from_bytes(
                query[: len(candidate)]
            )
            longest_match = max(
                longest_match,
                (8 * len(candidate) - diff_bits.bit_length()) // (8 * _CODE_BYTES),
            )
        return longest_match
