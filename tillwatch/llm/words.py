"""Convert texts to arrays of code points and word hashes."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from tillwatch.llm.arrays import sizes_to_bounds, mix64, concat_ranges

# Hiragana, katakana and the Han ideographs, which are written without spaces.
_UNSPACED_SCRIPT_RANGES = (
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x323AF),
)
_CODE_POINT_BITS = 21


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points, with a newline before each text, and text offsets."""
    strings = texts.to_pylist()
    code_points = np.frombuffer(
        "\n".join(["", *strings]).encode("utf-32-le"), np.uint32
    )
    return code_points, sizes_to_bounds([len(string) + 1 for string in strings])


@cache
def in_categories(*prefixes: str) -> np.ndarray:
    """Return a mask of the code points whose Unicode category starts with any of the prefixes."""
    category_names, category_ids = _build_unicode_category_table()
    return np.array([name.startswith(prefixes) for name in category_names])[
        category_ids
    ]


@cache
def lower_case_of(*prefixes: str) -> np.ndarray:
    """Return a table mapping code points in these categories to lowercase, and all others to 0."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    code_points = np.flatnonzero(in_categories(*prefixes))
    table[code_points] = [
        ord(chr(code_point).lower()[0]) for code_point in code_points.tolist()
    ]
    return table


@dataclass(frozen=True)
class WordBatch:
    """The words in a batch of texts: runs of letters, marks and digits, or single ideographs.

    Attributes:
        hashes: 64-bit hash of each lowercased word.
        starts, ends: Code point offsets of each word within its own text.
        bounds: Word offsets delimiting each text.
        line_bounds: Word offsets delimiting each line that contains words.
        gaps: Number of words preceding each line that contains no words.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    line_bounds: np.ndarray
    gaps: np.ndarray

    def text_at(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts into hashed words, ignoring case and separator characters."""
    code_points, text_bounds = to_code_points(texts)
    lowercased = lower_case_of("L", "M", "N").take(code_points)
    is_word_char = lowercased != 0
    is_joinable = is_word_char & ~_is_unspaced(lowercased)
    continues_word = np.concatenate(
        [[False], is_joinable[:-1] & is_joinable[1:], [False]]
    )[: len(code_points) + 1]
    starts = np.flatnonzero(is_word_char & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_char & ~continues_word[1:]) + 1

    position_bits = concat_ranges(0, ends - starts).view(np.uint64) << _CODE_POINT_BITS
    hashes = np.add.reduceat(
        mix64(position_bits | lowercased[is_word_char]),
        sizes_to_bounds(ends - starts)[:-1],
    )
    bounds = np.searchsorted(starts, text_bounds)
    text_starts = np.repeat(text_bounds[:-1] + 1, np.diff(bounds))
    line_starts = np.searchsorted(starts, np.flatnonzero(code_points == ord("\n")))
    line_bounds = np.unique(np.append(line_starts, len(starts)))
    gaps = line_starts[np.diff(line_starts, append=len(starts)) == 0]
    return WordBatch(
        hashes, starts - text_starts, ends - text_starts, bounds, line_bounds, gaps
    )


def _is_unspaced(code_points: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(code_points), bool)
    max_code_point = code_points.max(initial=0)
    for first, last in _UNSPACED_SCRIPT_RANGES:
        if max_code_point >= first:
            mask |= (code_points >= first) & (code_points <= last)
    return mask


@cache
def _build_unicode_category_table() -> tuple[list[str], np.ndarray]:
    category_ids = {}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    table = np.fromiter(
        (category_ids.setdefault(name, len(category_ids)) for name in categories),
        np.uint8,
    )
    return list(category_ids), table
