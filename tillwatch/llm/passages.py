"""Split texts into passages and compute the blocking keys used to find near duplicates.

The main passage type is the paragraph, keyed by its MinHash LSH bands. A paragraph is a long line,
a run of short lines (wrapped prose, lists, dialogue), or a whole text too short for either.

Quotations are often embedded in otherwise different paragraphs, so there is a second passage type:
the excerpt. Excerpts are selected by winnowing, and start wherever a shingle has the minimum hash
in a sliding window. Selection depends only on nearby words, so all copies yield the same excerpt.
"""

from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa

from tillwatch.llm.arrays import (
    sizes_to_bounds,
    combine_hashes,
    hash_windows,
    mix64,
    bounds_to_group_ids,
    concat_ranges,
)
from tillwatch.llm.words import WordBatch, split_words

_MAX_MINHASHES = 48


@dataclass(frozen=True)
class PassageRules:
    """Duplicate detection settings. Word comparison ignores case, punctuation and whitespace.

    Attributes:
        shingle_words: Number of words per shingle used to compare paragraphs.
        min_similarity: Minimum Jaccard similarity for two paragraphs to match.
        recall: Probability that two paragraphs at exactly ``min_similarity`` are compared.
        min_paragraph_words: Shorter lines are merged. Segments that are still shorter, such as
            headings, are not deduplicated unless they make up the whole text.
        quotation_words: Verbatim duplicates of this length are always detected, at any position.
        excerpt_words: Length of the excerpts used to detect them. Shorter duplicates are ignored.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    recall: float = 0.995
    min_paragraph_words: int = 20
    quotation_words: int = 50
    excerpt_words: int = 30

    def __post_init__(self):
        if not 0 < self.min_similarity <= 1 or not 0 < self.recall < 1:
            raise ValueError("min_similarity and recall must lie between 0 and 1")
        if not 0 < self.shingle_words < self.excerpt_words <= self.quotation_words:
            raise ValueError(
                "an excerpt must be longer than a shingle and fit in a quotation"
            )
        if self.min_paragraph_words < self.shingle_words:
            raise ValueError("a paragraph must hold a shingle")

    @property
    def banding(self) -> tuple[int, int]:
        """LSH band count and width, using the widest (most selective) bands that meet recall."""
        for band_width in range(_MAX_MINHASHES, 0, -1):
            miss_probability = 1 - self.min_similarity**band_width
            if miss_probability ** (_MAX_MINHASHES // band_width) <= 1 - self.recall:
                return (
                    ceil(log(1 - self.recall) / log(miss_probability))
                    if miss_probability
                    else 1
                ), band_width
        raise ValueError(f"{_MAX_MINHASHES} MinHash values cannot reach this recall")


@dataclass(frozen=True)
class Passages:
    """Ordered passages of a batch of texts. ``starts`` and ``sizes`` are measured in words."""

    words: WordBatch
    starts: np.ndarray
    sizes: np.ndarray
    is_paragraph: np.ndarray
    keys: np.ndarray
    key_bounds: np.ndarray


def find_passages(texts: pa.Array, rules: PassageRules) -> Passages:
    """Extract paragraphs, with one key per LSH band, and excerpts, keyed by their content hash."""
    words = split_words(texts)
    shingles = _hash_shingles(words, rules.shingle_words)
    paragraph_starts, paragraph_lengths = _split_paragraphs(
        words, rules.min_paragraph_words
    )
    shingle_counts = _count_shingles(paragraph_lengths, rules.shingle_words)
    bands = _compute_lsh_bands(
        shingles, paragraph_starts, shingle_counts, *rules.banding
    )

    excerpt_starts = _select_excerpt_starts(shingles, words.bounds, rules)
    last_offset = rules.excerpt_words - rules.shingle_words
    shingle_offsets = [*range(0, last_offset, rules.shingle_words), last_offset]
    excerpt_hashes = combine_hashes(
        *(shingles[excerpt_starts + offset] for offset in shingle_offsets)
    )

    starts = np.concatenate([paragraph_starts, excerpt_starts])
    sizes = np.concatenate(
        [paragraph_lengths, np.full(len(excerpt_starts), rules.excerpt_words)]
    )
    is_paragraph = np.arange(len(starts)) < len(paragraph_starts)
    key_counts = np.where(is_paragraph, bands.shape[1], 1)
    order = np.argsort(starts, kind="stable")
    keys = np.concatenate([bands.ravel(), excerpt_hashes]).view(np.int64)
    return Passages(
        words,
        starts[order],
        sizes[order],
        is_paragraph[order],
        keys[concat_ranges(sizes_to_bounds(key_counts)[order], key_counts[order])],
        sizes_to_bounds(key_counts[order]),
    )


def shingle_hashes(paragraphs: pa.Array, shingle_words: int) -> pa.ListArray:
    """Return the shingle hashes of each paragraph, including duplicates."""
    words = split_words(paragraphs)
    counts = _count_shingles(np.diff(words.bounds), shingle_words)
    shingles = _hash_shingles(words, shingle_words)[
        concat_ranges(words.bounds[:-1], counts)
    ]
    return pa.ListArray.from_arrays(sizes_to_bounds(counts), shingles.view(np.int64))


def build_shingle_sets(
    paragraphs: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each paragraph's distinct shingles as 0-based ids, and the paragraph bounds."""
    shingles = shingle_hashes(paragraphs, shingle_words)
    shingle_ids = shingles.values.dictionary_encode().indices.to_numpy()
    packed_pairs = np.sort(
        bounds_to_group_ids(shingles.offsets.to_numpy()) << 32 | shingle_ids
    )
    packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) != 0]
    return packed_pairs & 0xFFFFFFFF, np.searchsorted(
        packed_pairs, np.arange(len(paragraphs) + 1) << 32
    )


def _split_paragraphs(
    words: WordBatch, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and the length of each paragraph.

    Short lines are first merged up to the next blank line, so that a wrapped paragraph stays
    separate from its neighbours. Segments that are still short are then merged across blank lines.
    """
    splits = words.line_bounds
    for required_splits in (np.append(words.bounds, words.gaps), words.bounds):
        is_long = np.diff(splits) >= min_words
        splits = np.unique(
            np.concatenate([required_splits, splits[:-1][is_long], splits[1:][is_long]])
        )
    sizes = np.diff(splits)
    is_text_boundary = np.isin(splits, words.bounds)
    is_paragraph = (sizes >= min_words) | (is_text_boundary[:-1] & is_text_boundary[1:])
    return splits[:-1][is_paragraph], sizes[is_paragraph]


def _hash_shingles(words: WordBatch, width: int) -> np.ndarray:
    """Hash the shingle at each word, zero-padding short texts to exclude the next text's words."""
    shingles, sizes = hash_windows(words.hashes, width), np.diff(words.bounds)
    is_short = (sizes > 0) & (sizes < width)
    starts, sizes = words.bounds[:-1][is_short], sizes[is_short]
    padded = (
        words.hashes.take(starts + offset, mode="clip") * (offset < sizes)
        for offset in range(width)
    )
    shingles[starts] = combine_hashes(*padded)
    return shingles


def _count_shingles(word_counts: np.ndarray, width: int) -> np.ndarray:
    return np.maximum(word_counts - width + 1, word_counts > 0)


def _compute_lsh_bands(
    shingles: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    num_bands: int,
    band_width: int,
) -> np.ndarray:
    hashes = shingles[concat_ranges(starts, counts)].astype(np.uint32)
    offsets = sizes_to_bounds(counts)[:-1]
    # The hashes are already well mixed, so multiplying by an odd number is an adequate permutation.
    multipliers = (
        mix64(np.arange(1, num_bands * band_width + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    signature = np.array(
        [
            np.minimum.reduceat(hashes * multiplier, offsets)
            for multiplier in multipliers
        ]
    )
    band_ids = np.broadcast_to(
        np.arange(1, num_bands + 1)[:, None], (num_bands, len(starts))
    )
    return combine_hashes(
        band_ids, *signature.reshape(band_width, num_bands, len(starts))
    ).T


def _select_excerpt_starts(
    shingles: np.ndarray, bounds: np.ndarray, rules: PassageRules
) -> np.ndarray:
    """Select the excerpt start with the minimum shingle hash in each quotation-length window."""
    window_size = rules.quotation_words - rules.excerpt_words + 1
    fits_in_text = (
        np.arange(len(shingles)) + rules.excerpt_words
        <= bounds[1:][bounds_to_group_ids(bounds)]
    )
    # Zero is the minimum of any window that runs past the end of a text, and is never selected.
    ranks = (shingles.astype(np.uint32) | 1) * fits_in_text
    window_minima = _sliding_extreme(
        np.minimum, np.pad(ranks, window_size - 1), window_size
    )
    return np.flatnonzero(
        fits_in_text
        & (ranks == _sliding_extreme(np.maximum, window_minima, window_size))
    )


def _sliding_extreme(
    ufunc: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute a sliding-window minimum or maximum by repeatedly doubling the window size."""
    current_size = 1
    while current_size < window_size:
        shift = min(current_size, window_size - current_size)
        values = ufunc(values[:-shift], values[shift:])
        current_size = current_size + shift
    return values
