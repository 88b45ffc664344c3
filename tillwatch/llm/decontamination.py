"""Detect benchmark items in documents, verbatim or with words substituted, inserted or deleted.

Items are indexed by their LSH keys from ``cgk``. Item-sized windows of each document are hashed the
same way, and each collision is verified by computing the exact edit distance between the whole item
and the text around the window. Documents are never shuffled: the index is broadcast in blocks of
bounded size.

Items longer than a window are indexed in segments. By the pigeonhole principle, at least one
segment of a match stays within the edit rate. A bigram prefilter skips only windows that provably
cannot match: each edit breaks at most two word bigrams, so a match retains all the others.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    floor,
    inline,
    lit,
    sort_array,
    struct,
)

from tillwatch.llm import cgk
from tillwatch.llm.arrays import (
    sizes_to_bounds,
    hash_windows,
    bounds_to_group_ids,
    concat_ranges,
)
from tillwatch.llm.batches import map_texts, struct_array, sanitize_text
from tillwatch.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    left_join_by_document,
    exclude_documents,
)
from tillwatch.llm.words import WordBatch, split_words
from tillwatch.scale.lineage import materialize, materialize_with_metrics
from tillwatch.scale.windows import add_bucketed_window_columns

SEGMENTS_PER_BLOCK = 40_000

_SEGMENT_MASK = (1 << 22) - 1
_BIGRAM_HASH_BITS = 20
_MIN_COUNTED_FRACTION = 0.85
_WINDOW_BATCH_SIZE = 128
_MATCHES_SCHEMA = "array<struct<item_id long, start long, end long, distance long>>"


class _BigramPrefilter:
    """Prunes windows that share too few word bigrams with the benchmark to be a match."""

    def __init__(
        self,
        word_hashes: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        edit_rate: float,
    ):
        # Bit n - 1 of a slot is set if a segment of n words has a bigram that hashes to that slot.
        self._slots = np.zeros(1 << _BIGRAM_HASH_BITS, np.uint64)
        self._needed = {}
        bigram_slots = _hash_bigrams(word_hashes)
        for length in np.unique(lengths).tolist():
            bigram_starts = starts[lengths == length, None] + np.arange(length - 1)
            # Spam has long runs of one word, so skip repeated-word bigrams unless too few remain.
            is_counted = word_hashes[bigram_starts] != word_hashes[bigram_starts + 1]
            if is_counted.sum(axis=1).min() < _MIN_COUNTED_FRACTION * (length - 1):
                is_counted[:] = True
            self._slots[bigram_slots[bigram_starts[is_counted]]] |= 1 << length - 1
            self._needed[length] = is_counted.sum(
                axis=1
            ).min() - 2 * cgk.max_allowed_edits(length, edit_rate)

    def possible_windows(
        self, word_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and lengths of the windows that pass the prefilter."""
        masks = self._slots.take(_hash_bigrams(word_hashes))
        hit_positions = np.flatnonzero(masks)
        masks = masks[hit_positions]
        starts = [hit_positions[:0]]
        for length, min_hits in self._needed.items():
            if min_hits < 1:
                starts.append(np.arange(len(word_hashes)))
                continue
            bigram_starts = hit_positions[masks & (1 << length - 1) != 0]
            min_starts = (bigram_starts[min_hits - 1 :] - (length - 2)).clip(min=0)
            counts = (bigram_starts[: len(min_starts)] - min_starts + 1).clip(min=0)
            starts.append(
                np.unique(concat_ranges(min_starts, counts))
                if counts.any()
                else hit_positions[:0]
            )
        return np.concatenate(starts), np.repeat(
            [0, *self._needed], list(map(len, starts))
        )


class BenchmarkIndex:
    """LSH index over one block of benchmark items, with the data needed to verify collisions."""

    def __init__(
        self, items: pa.Table, edit_rate: float, recall: float, min_words: int
    ):
        words = split_words(items["text"].combine_chunks())
        self._item_ids = items["item_id"].combine_chunks()
        self._words = words.hashes
        self._bounds = words.bounds
        self._edit_rate = edit_rate
        self._hasher = cgk.hasher_for(edit_rate, recall)

        item_sizes = np.diff(words.bounds)
        segment_counts = np.where(
            item_sizes >= min_words, -(-item_sizes // cgk.WINDOW_WORDS), 0
        )
        item_idx = bounds_to_group_ids(sizes_to_bounds(segment_counts))
        segment_idx = concat_ranges(0, segment_counts)
        self._segment_items = item_idx
        self._segment_offsets = (
            segment_idx * item_sizes[item_idx] // segment_counts[item_idx]
        )
        lengths = (segment_idx + 1) * item_sizes[item_idx] // segment_counts[
            item_idx
        ] - self._segment_offsets
        starts = words.bounds[item_idx] + self._segment_offsets
        self._screen = _BigramPrefilter(words.hashes, starts, lengths, edit_rate)

        # Each index entry is an LSH key with its segment id packed into the low bits.
        key_batches = self._keys(words.hashes, starts, lengths, lengths)
        entries = [
            keys | segment_ids.view(np.uint64) for segment_ids, keys in key_batches
        ]
        self._entries = np.sort(np.concatenate([words.hashes[:0], *entries]))

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's matches with item id, span in code points and edit distance."""
        words, match_rows = split_words(texts), []
        for text_idx, item_idx, region_start, region_end in self._regions(words):
            item_words = self._words[
                self._bounds[item_idx] : self._bounds[item_idx + 1]
            ].tolist()
            distance, start, end = cgk.find_closest_passage(
                item_words, words.hashes[region_start:region_end].tolist()
            )
            if distance <= cgk.max_allowed_edits(len(item_words), self._edit_rate):
                span = (
                    words.starts[region_start + start],
                    words.ends[region_start + end - 1],
                )
                match_rows.append((text_idx, item_idx, *span, distance))
        text_idx, item_idx, start, end, distance = (
            np.array(match_rows, np.int64).reshape(-1, 5).T.copy()
        )
        matches = struct_array(
            {
                "item_id": self._item_ids.take(item_idx),
                "start": start,
                "end": end,
                "distance": distance,
            }
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)), matches
        )

    def _regions(self, words: WordBatch) -> list[list[int]]:
        """Merge collisions into candidate word ranges, as ``(text_idx, item_idx, start, end)``."""
        regions: list[list[int]] = []
        for text_idx, item_idx, start in sorted(set(self._collisions(words))):
            item_size = self._bounds[item_idx + 1] - self._bounds[item_idx]
            padding = 2 * cgk.max_allowed_edits(item_size, self._edit_rate)
            region_start = max(start - padding, words.bounds[text_idx])
            region_end = min(start + item_size + padding, words.bounds[text_idx + 1])
            if (
                regions
                and regions[-1][:2] == [text_idx, item_idx]
                and region_start <= regions[-1][3]
            ):
                regions[-1][3] = region_end
            else:
                regions.append([text_idx, item_idx, region_start, region_end])
        return regions

    def _collisions(self, words: WordBatch) -> Iterator[tuple[int, int, int]]:
        """Yield ``(text_idx, item_idx, estimated start word of the item)`` per LSH collision."""
        starts, lengths = self._screen.possible_windows(words.hashes)
        text_indices = words.text_at(starts)
        sizes = np.minimum(lengths, words.bounds[text_indices + 1] - starts)
        for window_ids, keys in self._keys(words.hashes, starts, sizes, lengths):
            first_entries = np.searchsorted(self._entries, keys)
            is_hit = (
                self._entries.take(first_entries, mode="clip") ^ keys <= _SEGMENT_MASK
            )
            window_ids = window_ids[is_hit]
            keys = keys[is_hit]
            first_entries = first_entries[is_hit]
            counts = (
                np.searchsorted(self._entries, keys | _SEGMENT_MASK, side="right")
                - first_entries
            )
            segment_ids = (
                self._entries[concat_ranges(first_entries, counts)] & _SEGMENT_MASK
            ).view(np.int64)
            packed_pairs = np.unique(
                np.repeat(window_ids, counts) * (_SEGMENT_MASK + 1) + segment_ids
            )
            hit_windows, hit_segments = np.divmod(packed_pairs, _SEGMENT_MASK + 1)
            item_starts = starts[hit_windows] - self._segment_offsets[hit_segments]
            columns = (
                text_indices[hit_windows],
                self._segment_items[hit_segments],
                item_starts,
            )
            yield from zip(*(column.tolist() for column in columns))

    def _keys(
        self,
        word_hashes: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        lengths: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of ``(window ids, LSH keys)``, with the segment id bits of keys cleared."""
        for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
            window_ids = np.arange(
                batch_start, min(batch_start + _WINDOW_BATCH_SIZE, len(starts))
            )
            windows = cgk.build_window_matrix(
                word_hashes, starts[window_ids], sizes[window_ids]
            )
            keys = self._hasher.keys(windows, lengths[window_ids])
            yield np.repeat(window_ids, keys.shape[1]), keys.ravel() & ~np.uint64(
                _SEGMENT_MASK
            )


def find_benchmark_items(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    edit_rate: float = 0.2,
    recall: float = 0.97,
    min_words: int = 5,
    block_segments: int = SEGMENTS_PER_BLOCK,
) -> DataFrame:
    """Return one row per match: ``DOCUMENT_KEY``, ``item_id``, ``start``, ``end``, ``distance``.

    ``distance`` is the word-level edit distance. Case, punctuation and whitespace are ignored.
    Verbatim copies are always found, and every match is verified exactly. If an item occurs several
    times in a row, the closest copy is returned, with ties going to the first.

    Args:
        benchmark_df: Items with ``item_id`` and ``text``. Rows are deduplicated, and a null id is
            reported as null. An empty benchmark produces no matches.
        edit_rate: Maximum edit distance of a match, as a fraction of the item's word count.
        recall: Target recall for matches at the maximum edit distance.
        min_words: Minimum item length. Shorter items, including null and empty ones, are skipped
            because they would match by chance.
        block_segments: Maximum number of segments indexed and broadcast at once, which a block's
            last item may exceed. A segment takes about 3 kB. Each additional block costs one more
            scan of the documents.
    """
    if not 0 <= edit_rate < 1:
        raise ValueError("edit_rate must be at least 0 and below 1")
    spark = docs_df.sparkSession
    max_segments = ceil(F.length("text") / cgk.WINDOW_WORDS)
    deduped_df = benchmark_df.select(
        col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    cumulative_df = add_bucketed_window_columns(
        deduped_df, [], ["item_id", "text"], running={"so_far": max_segments}
    )
    items_df, metrics = materialize_with_metrics(
        cumulative_df.withColumn(
            "block", floor((col("so_far") - max_segments) / block_segments)
        ),
        last=coalesce(F.max("block"), lit(0)),
    )

    def search_block(block_id: int) -> DataFrame:
        block_items = items_df.filter(col("block") == block_id).toArrow()
        broadcast_index = spark.sparkContext.broadcast(
            BenchmarkIndex(block_items, edit_rate, recall, min_words)
        )
        matches = map_texts(
            spark, lambda texts: broadcast_index.value.search(texts), _MATCHES_SCHEMA
        )
        searched_df = docs_df.select(document_key(), matches.alias("matches"))
        matches_df = materialize(searched_df.select(DOCUMENT_KEY, inline("matches")))
        broadcast_index.unpersist()
        return matches_df

    return reduce(
        DataFrame.union, map(search_block, range(metrics["last"] + 1))
    ).distinct()


def flag_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, **kwargs
) -> DataFrame:
    """Add a ``contaminated`` flag and the ``matches`` from ``find_benchmark_items`` to each row."""
    match_struct = struct("item_id", "start", "end", "distance")
    matches_by_doc = find_benchmark_items(docs_df, benchmark_df, **kwargs).groupBy(
        DOCUMENT_KEY
    )
    joined_df = left_join_by_document(
        docs_df,
        matches_by_doc.agg(sort_array(collect_list(match_struct)).alias("matches")),
    )
    return joined_df.withColumns(
        {
            "contaminated": col("matches").isNotNull(),
            "matches": coalesce("matches", array()),
        }
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, **kwargs
) -> DataFrame:
    """Drop the rows in which ``find_benchmark_items`` finds a match."""
    return exclude_documents(
        docs_df, find_benchmark_items(docs_df, benchmark_df, **kwargs)
    )


def _hash_bigrams(word_hashes: np.ndarray) -> np.ndarray:
    return (hash_windows(word_hashes, 2) >> 64 - _BIGRAM_HASH_BITS).view(np.int64)
