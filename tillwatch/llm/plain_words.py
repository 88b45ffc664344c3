"""Find words that do not look like identifiers but match one of a given set of lexical patterns.

Materializing the patterns of every word would take many times the space of the corpus. Instead, the
target patterns are hashed into a fixed-size bitmap prefilter (a single-hash Bloom filter), which
has no false negatives and a few false positives.
"""

import re
import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from tillwatch.llm.arrays import mix64
from tillwatch.llm.identifiers import (
    CONTEXT_CHARS,
    find_identifiers,
    extract_lexical_patterns,
)
from tillwatch.llm.words import to_code_points

# The shape of a plain word is uninformative, so its first pattern is the word itself.
WORD_PREFIX = "word:"

_PREFILTER_BITS = 1 << 24
_PATTERN_POSITIONS = ("word", "after", "before")
_JOINER_CODE_POINTS = [ord(char) for char in ".%+/-'’"]


def sieve_slots(patterns: pa.Array) -> pa.Array:
    """Return the prefilter bit index of each pattern."""
    parts = [pattern.partition(":") for pattern in patterns.to_pylist()]
    code_points, bounds = to_code_points(
        pa.array([part[2] for part in parts], pa.string())
    )
    position_ids = np.array(
        [_PATTERN_POSITIONS.index(part[0]) for part in parts], np.uint32
    )
    return pa.array(
        _slots(_prefix_sums(code_points), bounds[:-1] + 1, bounds[1:], position_ids),
        pa.int32(),
    )


def build_prefilter(slots: np.ndarray) -> np.ndarray:
    """Build a packed bitmap with the given bits set."""
    bits = np.zeros(_PREFILTER_BITS, bool)
    bits[slots] = True
    return np.packbits(bits, bitorder="little")


def filter_word_mentions(
    prefilter: np.ndarray, texts: pa.Array
) -> Iterator[list[tuple]]:
    """Yield each text's word mentions that pass the prefilter and do not overlap an identifier."""
    code_points, bounds = to_code_points(texts)
    prefix_sums = _prefix_sums(code_points)
    is_word_char = _word_character_mask(regex).take(code_points)
    # Boundaries must match ``extract_lexical_patterns``: regex scans backward, re scans forward.
    run_starts, run_ends = _find_runs(is_word_char)
    forward_run_ends = np.append(
        _find_runs(_word_character_mask(re).take(code_points))[1], len(code_points)
    )
    is_boundary = np.ones(len(run_starts) + 1, bool)
    is_boundary[1:-1] = (run_starts[1:] > run_ends[:-1] + 1) | ~np.isin(
        code_points[run_ends[:-1]], _JOINER_CODE_POINTS
    )
    first_runs = np.flatnonzero(is_boundary[:-1])
    starts = run_starts[first_runs]
    ends = run_ends[is_boundary[1:]]

    word_counts = np.diff(np.searchsorted(starts, bounds))
    context_starts = np.maximum(
        starts - CONTEXT_CHARS, np.repeat(bounds[:-1] + 1, word_counts)
    )
    context_ends = np.minimum(ends + CONTEXT_CHARS, np.repeat(bounds[1:], word_counts))
    padded_run_starts = np.append([0, 0], run_starts)
    next_word_ends = forward_run_ends[
        np.searchsorted(forward_run_ends[:-1], ends, side="right")
    ]
    is_candidate = np.zeros(len(starts), bool)
    for position, pattern_starts, pattern_ends in (
        ("word", starts, ends),
        (
            "after",
            np.maximum(padded_run_starts[first_runs + 1], context_starts),
            starts,
        ),
        ("after", np.maximum(padded_run_starts[first_runs], context_starts), starts),
        ("before", ends, np.minimum(next_word_ends, context_ends)),
    ):
        slots = _slots(
            prefix_sums,
            pattern_starts,
            pattern_ends,
            _PATTERN_POSITIONS.index(position),
        )
        is_candidate |= (prefilter.take(slots >> 3) >> (slots & 7) & 1) != 0

    spans = np.column_stack([starts[is_candidate], ends[is_candidate]])
    spans_by_text = np.split(spans, np.searchsorted(spans[:, 0], bounds[1:-1]))
    for text, text_spans, text_offset in zip(texts, spans_by_text, bounds + 1):
        yield (
            _build_mentions(text.as_py(), (text_spans - text_offset).tolist())
            if len(text_spans)
            else []
        )


def _build_mentions(text: str, spans: list[list[int]]) -> list[tuple]:
    identifier_mask = bytearray(len(text))
    mentions = []
    for _, start, end in find_identifiers(text):
        identifier_mask[start:end] = b"\1" * (end - start)
    for start, end in spans:
        if 1 not in identifier_mask[start:end]:
            value = text[start:end]
            context_patterns = extract_lexical_patterns(text, start, end)[1:]
            mentions.append(
                (None, start, end, value, [WORD_PREFIX + value, *context_patterns])
            )
    return mentions


def _find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    transitions = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return transitions[::2], transitions[1::2]


def _slots(
    prefix_sums: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    position_id: np.ndarray | int,
) -> np.ndarray:
    return (prefix_sums[ends - 1] - prefix_sums[starts - 1] + position_id) & (
        _PREFILTER_BITS - 1
    )


def _prefix_sums(code_points: np.ndarray) -> np.ndarray:
    return np.cumsum(_code_point_weights().take(code_points), dtype=np.uint32)


@cache
def _code_point_weights() -> np.ndarray:
    """Return a hash weight per code point, such that lowercasing a text preserves its sum."""
    weights = mix64(np.arange(1, sys.maxunicode + 2, dtype=np.uint64)).astype(np.uint32)
    for char in regex.findall(
        r"\p{Changes_When_Lowercased}", _all_unicode_characters()
    ):
        weights[ord(char)] = weights[[*map(ord, char.lower())]].sum(dtype=np.uint32)
    weights[ord("ς")] = weights[ord("σ")]
    return weights


@cache
def _word_character_mask(engine) -> np.ndarray:
    mask = np.zeros(sys.maxunicode + 1, bool)
    for match in engine.finditer(r"\w+", _all_unicode_characters()):
        mask[match.start() : match.end()] = True
    return mask


def _all_unicode_characters() -> str:
    return (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
