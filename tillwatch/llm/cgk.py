"""Locality-sensitive hashing (LSH) for edit distance, with exact verification of matches.

The CGK embedding is from Chakraborty, Goldenberg and Koucký, "Streaming algorithms for embedding
and computing edit distance in the low distance regime" (2016). At each step, a random walk emits
the current symbol, then advances or stays according to a random bit derived from the symbol and
the step. Walks over two similar sequences resynchronize after an edit, so their embeddings have a
small Hamming distance. Sampling a few positions of the embedding then gives an LSH key on which
similar sequences are likely to collide.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from tillwatch.llm.arrays import combine_hashes

WINDOW_WORDS = 64

_STEPS_PER_WORD = 2
_KEYS_PER_WALK = 4
_SAMPLES_PER_KEY = 4
_MAX_WALKS = 512
_CALIBRATION_TRIALS = 400


@dataclass(frozen=True)
class WindowHasher:
    """LSH hasher holding the random multipliers and sample positions of independent CGK walks."""

    coins: np.ndarray
    positions: np.ndarray

    def keys(self, windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a row of LSH keys per ``build_window_matrix`` row, hashed at the given length."""
        num_windows = len(windows)
        num_walks = len(self.coins)
        embeddings = np.empty(
            (_STEPS_PER_WORD * lengths.max(initial=0), num_windows, num_walks),
            np.uint32,
        )
        cursors = np.repeat(
            np.arange(num_windows)[:, None] * windows.shape[1], num_walks, axis=1
        )
        for step, symbols in enumerate(embeddings):
            symbols[:] = windows.take(cursors)
            cursors += (symbols * self.coins[:, step]) >> 31

        walk_offsets = np.arange(num_windows * num_walks).reshape(
            num_windows, num_walks, 1
        )
        num_steps = _STEPS_PER_WORD * lengths[:, None, None]
        table_ids = np.arange(num_walks * _KEYS_PER_WALK).reshape(
            num_walks, _KEYS_PER_WALK
        )
        samples = (
            embeddings.take(
                (fraction * num_steps).astype(np.int64) * (num_windows * num_walks)
                + walk_offsets
            )
            for fraction in self.positions
        )
        return combine_hashes(num_steps << 32 | table_ids, *samples).reshape(
            num_windows, table_ids.size
        )


def build_window_matrix(
    word_hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return one zero-padded row of non-zero symbols per window. Walks stop at the padding."""
    columns = np.arange(WINDOW_WORDS + 1)
    symbols = (
        word_hashes.take(starts[:, None] + columns, mode="clip").astype(np.uint32) | 1
    )
    return symbols * (columns < sizes[:, None])


def max_allowed_edits(num_words: int, edit_rate: float) -> int:
    """Return the maximum edit distance allowed for a match of ``num_words`` words."""
    return int(num_words * edit_rate + 1e-9)


@cache
def hasher_for(edit_rate: float, recall: float) -> WindowHasher:
    """Build a hasher with the fewest walks that reach the target ``recall`` in the worst case.

    Recall is estimated by simulating full-length windows with the maximum number of edits.
    """
    rng = np.random.default_rng(0)
    originals = rng.integers(1, 1 << 32, (_CALIBRATION_TRIALS, WINDOW_WORDS))
    num_edits = max_allowed_edits(WINDOW_WORDS, edit_rate)
    edited = np.array(
        [_apply_random_edits(list(words), num_edits, rng) for words in originals]
    )
    starts = np.arange(_CALIBRATION_TRIALS) * WINDOW_WORDS
    lengths = np.full(_CALIBRATION_TRIALS, WINDOW_WORDS)
    window_matrices = [
        build_window_matrix(words.ravel(), starts, lengths)
        for words in (originals, edited)
    ]

    multipliers = rng.integers(
        0, 1 << 32, (_MAX_WALKS, _STEPS_PER_WORD * WINDOW_WORDS), np.uint32
    )
    # Stratify the samples across the embedding so that each key depends on different words.
    strata = np.arange(_SAMPLES_PER_KEY)[:, None, None]
    offsets = rng.random((_SAMPLES_PER_KEY, _MAX_WALKS, _KEYS_PER_WALK))
    positions = (strata + offsets) / _SAMPLES_PER_KEY
    has_collision = np.zeros(_CALIBRATION_TRIALS, bool)
    for walk in range(_MAX_WALKS):
        walk_hasher = WindowHasher(
            multipliers[walk : walk + 1], positions[:, walk : walk + 1]
        )
        has_collision |= np.equal(
            *(walk_hasher.keys(windows, lengths) for windows in window_matrices)
        ).any(axis=1)
        if has_collision.mean() >= recall:
            return WindowHasher(multipliers[: walk + 1], positions[:, : walk + 1])
    raise ValueError(
        f"{_MAX_WALKS} walks do not reach recall {recall} at edit rate {edit_rate}"
    )


def find_closest_passage(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int, int]:
    """Return ``(edit distance, start, end)`` for the span of ``text`` closest to ``pattern``."""
    distance, end = _find_best_match_end(pattern, text)
    _, length = _find_best_match_end(pattern[::-1], text[:end][::-1])
    return distance, end - length, end


def _find_best_match_end(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return ``(edit distance, end)`` of the best match using Myers' bit-vector algorithm (1999).

    The bit vectors encode the +1 and -1 deltas between adjacent cells of the edit distance matrix.
    """
    match_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, word in enumerate(text, 1):
        match_mask = match_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) & full_mask
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        best = min(best, (distance, end))
    return best


def _apply_random_edits(
    words: list[int], num_edits: int, rng: np.random.Generator
) -> list[int]:
    for _ in range(num_edits):
        num_deleted, num_inserted = ((1, 1), (1, 0), (0, 1))[rng.integers(3)]
        position = rng.integers(len(words))
        words[position : position + num_deleted] = rng.integers(
            1, 1 << 32, num_inserted
        )
    return [*words, *rng.integers(1, 1 << 32, num_edits)][:WINDOW_WORDS]
