"""Tokenize a batch of UTF-8 texts into words, represented as byte ranges and 64-bit hashes."""

import string
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np

from staylens.llm.arrays import (
    lengths_to_offsets,
    unique_per_sequence,
    mix64,
    sequence_ids,
    concat_ranges,
    find_runs,
    sort_per_sequence,
)

SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


def _build_translation_table(separators: str, lower_case: bool) -> bytes:
    """Build a byte translation table that maps separators to spaces and optionally lowercases A-Z."""
    table = bytes(SPACE if chr(byte) in separators else byte for byte in range(256))
    return table.lower() if lower_case else table


WHITESPACE_DELIMITED = _build_translation_table(string.whitespace, lower_case=False)
WHITESPACE_DELIMITED_LOWER = _build_translation_table(
    string.whitespace, lower_case=True
)
# Every non-alphanumeric ASCII character is a separator; non-ASCII characters never are.
ALPHANUMERIC_LOWER = _build_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum()), lower_case=True
)


def ngram_length(window: int) -> int:
    """Return the fingerprint n-gram length, in words, for a window size.

    It is long enough to make chance matches rare and short enough to leave several n-grams to choose from.
    """
    return (3 * window + 4) // 5


class Words:
    """A tokenized batch of texts. Words are indexed across the batch; text ``i`` has words ``bounds[i]:bounds[i + 1]``.

    Word ``w`` is ``data[starts[w]:stops[w]]``, and text ``i`` starts at byte ``offsets[i]``. Null texts have no words.
    """

    def __init__(self, texts: Sequence[bytes | None], translation_table: bytes):
        texts = [text or b"" for text in texts]
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        self.offsets = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        in_word = np.frombuffer(self.data, np.uint8) != SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = edges[0::2].copy()
        self.stops = edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, computed in 8-byte chunks."""
        lengths = self.stops - self.starts
        hashes = mix64(self._read(self.starts, lengths)) + lengths.view(np.uint64)
        long_idx = np.flatnonzero(lengths > 8)
        num_tail_chunks = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, num_tail_chunks)
        chunk_offsets = 8 * concat_ranges(1, num_tail_chunks)
        tail_chunks = self._read(
            self.starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        )
        np.add.at(
            hashes, word_idx, mix64(mix64(tail_chunks) + chunk_offsets.view(np.uint64))
        )
        return hashes

    def term_counts(
        self, stem_lengths: Iterable[int]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (text index, term, count) arrays for whole-word hashes, then for the stems of each length.

        A stem is a fixed-length prefix of a longer word, as a big-endian integer. Stem lengths must be under 8 bytes.
        """
        text_idx = sequence_ids(self.counts)
        hashes = sort_per_sequence(self.hashes, self.bounds)
        run_starts, counts = find_runs(text_idx, hashes)
        yield text_idx[run_starts], hashes[run_starts], counts
        # Sorting once by the 8-byte prefix also sorts the stems of every length.
        prefixes = sort_per_sequence(
            self._read(self.starts, self.stops - self.starts).byteswap(), self.bounds
        )
        run_starts, counts = find_runs(text_idx, prefixes)
        text_idx = text_idx[run_starts]
        prefixes = prefixes[run_starts]
        for length in sorted(stem_lengths):
            longer_idx = np.flatnonzero((prefixes >> 8 * (7 - length)) & 0xFF)
            text_idx = text_idx[longer_idx]
            prefixes = prefixes[longer_idx]
            counts = counts[longer_idx]
            stems = prefixes >> 8 * (8 - length)
            run_starts, _ = find_runs(text_idx, stems)
            yield text_idx[run_starts], stems[run_starts], np.add.reduceat(
                counts, run_starts
            )

    def passage(self, start: int, stop: int) -> bytes:
        """Return the words in ``[start, stop)``, separated by one or more spaces."""
        return (
            self.data[self.starts[start] : self.stops[stop - 1]]
            if start < stop
            else b""
        )

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_idx, side="right") - 1

    def grams(self, length: int) -> np.ndarray:
        """Hash the n-gram of ``length`` words starting at each word. N-grams that run past a text's end are invalid."""
        ngrams = self.hashes.copy()
        for offset in range(1, length):
            ngrams *= _HASH_MULTIPLIER
            ngrams[:-offset] += self.hashes[offset:]
        return mix64(ngrams)

    def shingle_sets(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes and their bounds.

        A non-empty text with fewer than ``length`` words produces a single shingle.
        """
        counts = np.maximum(self.counts - length + 1, self.counts > 0)
        shingles = self.grams(length)[concat_ranges(self.bounds[:-1], counts)]
        bounds = lengths_to_offsets(counts)
        short_idx = np.flatnonzero((self.counts > 0) & (self.counts < length))
        shingles[bounds[short_idx]] = 0
        for offset in range(length - 1):
            short_idx = short_idx[self.counts[short_idx] > offset]
            shingles[bounds[short_idx]] = mix64(
                shingles[bounds[short_idx]]
                + self.hashes[self.bounds[short_idx] + offset]
            )
        return unique_per_sequence(shingles, bounds)

    def winnow(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Select the minimum-hash n-gram in every sliding window of ``window`` words within a text.

        Returns each window's start index and the selected n-gram's index and hash. Ties go to the leftmost n-gram, so
        identical windows select the same one regardless of position.
        """
        length = ngram_length(window)
        ngrams = self.grams(length)
        index_mask = _LOW_BYTE_MASKS[4]
        rolling_min = (ngrams & ~index_mask) | np.arange(len(ngrams), dtype=np.uint64)
        covered = 1
        ngrams_per_window = window - length + 1
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            rolling_min[:-step] = np.minimum(rolling_min[:-step], rolling_min[step:])
            covered += step
        window_starts = concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - window + 1, 0)
        )
        min_idx = (rolling_min[window_starts] & index_mask).view(np.int64)
        return window_starts, min_idx, ngrams[min_idx]

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read ``lengths`` bytes (at most 8) from each start offset as a little-endian integer."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
