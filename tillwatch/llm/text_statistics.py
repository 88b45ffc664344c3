"""Compute word, line and character counts for texts."""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm.arrays import (
    sizes_to_bounds,
    group_sums,
    combine_hashes,
    hash_windows,
    bounds_to_group_ids,
)
from tillwatch.llm.words import to_code_points, in_categories

REPEAT_WINDOW_WORDS = 8

_WHITE_SPACE = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"
_SENTENCE_TERMINATORS = ".?!"
_CHARACTER_COUNT_COLUMNS = (
    "n_other",
    "n_letters",
    "n_upper",
    "n_digits",
    "n_stops",
    "n_symbols",
)
_WORD_COUNT_COLUMNS = ("n_words", "n_distinct_words", "n_repeat_words")
COUNT_COLUMNS = (
    *_WORD_COUNT_COLUMNS,
    "word_chars",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_COUNT_COLUMNS,
)


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``COUNT_COLUMNS`` for each text. Words are split on ASCII whitespace.

    ``n_repeat_words`` counts the words covered by 8-word windows that occur more than once in the
    text. Blank lines are ignored, and ``n_dup_lines`` counts lines that duplicate an earlier one.
    The character counts are mutually exclusive and sum to ``word_chars``, so ``n_letters`` excludes
    ``n_upper``.
    """
    counts = {**_count_words(texts), **_count_lines(texts), **_count_characters(texts)}
    counts["word_chars"] = sum(counts[name] for name in _CHARACTER_COUNT_COLUMNS)
    return {name: counts[name] for name in COUNT_COLUMNS}


def _count_words(texts: pa.Array) -> dict[str, np.ndarray]:
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    word_ids = (
        tokens.flatten()
        .dictionary_encode()
        .indices.to_numpy()[is_word]
        .astype(np.uint64)
    )
    bounds = sizes_to_bounds(group_sums(is_word, tokens.offsets.to_numpy()))
    text_ids = bounds_to_group_ids(bounds)

    sorted_keys = np.sort(text_ids << 32 | word_ids.view(np.int64))
    is_first_occurrence = np.diff(sorted_keys, prepend=-1) != 0

    window_starts = np.flatnonzero(
        np.arange(len(word_ids)) + REPEAT_WINDOW_WORDS <= bounds[1:][text_ids]
    )
    window_hashes = combine_hashes(
        hash_windows(word_ids, REPEAT_WINDOW_WORDS), text_ids.view(np.uint64)
    )[window_starts]
    unique_hashes, hash_counts = np.unique(window_hashes, return_counts=True)
    is_repeated = pc.is_in(
        window_hashes, pa.array(unique_hashes[hash_counts > 1])
    ).to_numpy(zero_copy_only=False)
    in_repeated_window = np.zeros(len(word_ids), bool)
    in_repeated_window[
        window_starts[is_repeated, None] + np.arange(REPEAT_WINDOW_WORDS)
    ] = True
    return {
        "n_words": np.diff(bounds),
        "n_distinct_words": group_sums(is_first_occurrence, bounds),
        "n_repeat_words": group_sums(in_repeated_window, bounds),
    }


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    lines_per_text = [list(filter(bytes.strip, text.split(b"\n"))) for text in encoded]
    return {
        "n_lines": np.array([len(lines) for lines in lines_per_text], np.int64),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text], np.int64
        ),
    }


def _count_characters(texts: pa.Array) -> dict[str, np.ndarray]:
    code_points, bounds = to_code_points(texts)
    class_ids = _character_class_table().take(code_points)
    return {
        name: group_sums(class_ids == i, bounds)
        for i, name in enumerate(_CHARACTER_COUNT_COLUMNS)
    }


@cache
def _character_class_table() -> np.ndarray:
    class_members = {
        "n_letters": in_categories("L", "M"),
        "n_upper": in_categories("Lu"),
        "n_digits": in_categories("N"),
        "n_stops": list(map(ord, _SENTENCE_TERMINATORS)),
        "n_symbols": list(map(ord, _SYMBOLS)),
    }
    class_ids = np.zeros(len(class_members["n_letters"]), np.uint8)
    for name, characters in class_members.items():
        class_ids[characters] = _CHARACTER_COUNT_COLUMNS.index(name)
    class_ids[list(map(ord, _WHITE_SPACE))] = len(_CHARACTER_COUNT_COLUMNS)
    return class_ids
