"""Unicode script detection, word segmentation and hashed character n-grams for a batch of texts."""

import sys
from collections.abc import Sequence
from functools import cache

import numpy as np
import regex

from staylens.llm.arrays import lengths_to_offsets, sums

# Inclusive code point ranges of each script's Unicode blocks. All other letters share one fallback script.
SCRIPT_RANGES = {
    "Latin": (
        (0x0041, 0x036F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F), (0x2DE0, 0x2DFF), (0xA640, 0xA69F)),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF), (0xFB1D, 0xFB4F)),
    "Arabic": (
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Oriya": ((0x0B00, 0x0B7F),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Sinhala": ((0x0D80, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Tibetan": ((0x0F00, 0x0FFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF), (0x1C90, 0x1CBF)),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
NO_SCRIPT = 0
SCRIPT_COUNT = len(SCRIPT_RANGES) + 2
MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@cache
def _build_codepoint_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build is-letter, script ID and lowercase tables by code point. The last two are 0 except for letters and marks."""
    codepoints = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = codepoints.tobytes().decode("utf-32-le", "surrogatepass")
    is_letter, is_mark = np.zeros((2, len(codepoints)), bool)
    for mask, pattern in ((is_letter, r"\p{L}+"), (is_mark, r"\p{M}+")):
        for match in regex.finditer(pattern, characters):
            mask[match.start() : match.end()] = True
    scripts = np.full(len(codepoints), SCRIPT_COUNT - 1, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in ranges:
            scripts[first : last + 1] = script_id
    for upper_char in regex.findall(r"[\p{Lu}\p{Lt}]", characters):
        codepoints[ord(upper_char)] = ord(upper_char.lower()[0])
    return (
        is_letter,
        scripts * (is_letter | is_mark),
        codepoints * (is_letter | is_mark),
    )


class Letters:
    """A batch of texts segmented into words, where a word is a run of letters and marks in a single script.

    ``starts``, ``lengths`` and ``scripts`` have one entry per word. Text ``i`` contains words
    ``bounds[i]:bounds[i + 1]`` and starts at character ``offsets[i]``.
    """

    def __init__(self, texts: Sequence[bytes | None]):
        decoded = [(text or b"").decode(errors="replace") for text in texts]
        padding = " " * MAX_NGRAM_LENGTH
        codepoints = np.frombuffer(
            padding.join(["", *decoded, ""]).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        is_letter, scripts, self._folded = (
            table[codepoints] for table in _build_codepoint_tables()
        )
        self.offsets = lengths_to_offsets(
            [len(text) + len(padding) for text in decoded]
        ) + len(padding)
        self.has_letter = sums(is_letter, self.offsets) > 0
        self._in_word = scripts != NO_SCRIPT
        edges = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
        start_idx = np.flatnonzero(self._in_word[edges])
        self.starts = edges[start_idx]
        self.lengths = edges[start_idx + 1] - edges[start_idx]
        self.scripts, self.bounds = scripts[self.starts], np.searchsorted(
            self.starts, self.offsets
        )

    def grams(self, bits: int) -> list[np.ndarray]:
        """Return one array per n-gram length, with a hash bucket for every character of every word.

        For n > 1, the n-gram starts one position before that character.
        """
        lowercased = self._folded
        size = len(self._folded) - MAX_NGRAM_LENGTH
        hashes = np.ones(size, np.uint32)
        char_idx = np.flatnonzero(self._in_word[1 : size + 1])
        buckets = []
        for offset in (1, 0, *range(2, MAX_NGRAM_LENGTH)):
            hashes += lowercased[offset : size + offset]
            hashes *= _HASH_MULTIPLIER
            buckets.append((hashes[char_idx] >> (32 - bits)).astype(np.intp))
        return buckets
