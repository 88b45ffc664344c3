"""Pack documents into training sequences with the minimum bin slack heuristic.

Each sequence starts with the longest remaining chunk. Subset-sum dynamic programming on a bitset
then finds the available lengths that best fill the remaining space, and those chunks are removed.

Chunks of equal length are interchangeable, so the packing plan is built from a length histogram,
and each combination is reused until one of its lengths runs out. Plan size and cost scale with the
capacity rather than the corpus, yet any chunk can be assigned to any sequence. Spark indexes the
chunks of each length, and that index maps each chunk to its slot in the plan.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from tillwatch.llm.arrays import sizes_to_bounds, bounds_to_group_ids, concat_ranges
from tillwatch.llm.batches import map_batches, slice_by_bytes, sanitize_text
from tillwatch.llm.tokenizing import (
    TOKENIZER_SLICE_BYTES,
    to_binary_array,
    broadcast_tokenizer,
)
from tillwatch.scale.lineage import materialize
from tillwatch.session import get_shuffle_partitions

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_COLUMNS = (
    "length",
    "first_number",
    "end_number",
    "first_sequence",
    "copies",
    "offset",
)
_CHUNK_KEY_COLUMNS = ("doc_id", "piece", "ids_crc32")
_BUCKETS_PER_PARTITION = 8


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split it only if it exceeds ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` in the document, ``length``,
    ``ids`` and their checksum ``ids_crc32``. A null or empty text yields one chunk containing only
    ``end_id``. Each row is treated as a separate document, even if its id is null or duplicated.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    get_tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], TOKENIZER_SLICE_BYTES):
                token_ids, bounds = get_tokenizer().encode(
                    batch["text"][row_slice], end_id
                )
                yield _build_chunk_batch(
                    batch["doc_id"][row_slice], token_ids, np.diff(bounds), capacity
                )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return map_batches(texts, chunk_batches, _CHUNK_SCHEMA).withColumn(
        "ids_crc32", crc32("ids")
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in it, both 0-based and without gaps.

    ``chunks`` is the output of ``tokenize_and_chunk``, with or without the ``ids`` column. Ties
    between chunks of equal length are broken by a hash of their key columns.
    """
    materialized = materialize(chunks)
    length_counts = dict(materialized.groupBy("length").count().take(capacity + 1))
    if not all(length and 0 < length <= capacity for length in length_counts):
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    plan = np.array(list(_slots(length_counts, capacity)), np.int64).reshape(
        -1, len(_SLOT_COLUMNS)
    )
    slots = materialized.sparkSession.createDataFrame(
        pa.table(list(plan.T), names=_SLOT_COLUMNS)
    )

    index_in_slot = col("number") - col("first_number")
    return (
        _number_by_length(materialized)
        .join(broadcast(slots), "length")
        .filter((index_in_slot >= 0) & (col("number") < col("end_number")))
        .select(
            "row.*",
            expr("first_sequence + (number - first_number) div copies").alias(
                "sequence_id"
            ),
            (col("offset") + index_in_slot % col("copies") * col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def plan_bins(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield length combinations and the number of bins each fills, until all chunks are packed."""
    available = dict(sorted(length_counts.items(), reverse=True))
    while available:
        combination = _find_fullest_bin(available, capacity)
        num_bins = min(
            available[length] // copies for length, copies in combination.items()
        )
        for length, copies in combination.items():
            available[length] -= num_bins * copies
            if not available[length]:
                del available[length]
        yield combination, num_bins


def _find_fullest_bin(available: dict[int, int], capacity: int) -> Counter:
    """Find the fullest bin, trying long chunks first so short ones can fill gaps in later bins."""
    longest = next(iter(available))
    free_space = capacity - longest
    # Bit n of ``sums`` is set if a subset of the chunks tried so far has total length n.
    sums, mask, history = 1, (2 << free_space) - 1, []
    for length, count in available.items():
        if sums >> free_space:
            break
        for _ in range(min(count - (length == longest), free_space // length)):
            history.append((length, sums))
            sums |= (sums << length) & mask

    combination = Counter([longest])
    remaining = sums.bit_length() - 1
    for length, previous_sums in reversed(history):
        if not (previous_sums >> remaining) & 1:
            combination[length] += 1
            remaining -= length
    return combination


def _slots(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the chunk index range and target position for each length in each combination."""
    assigned, sequence_id = Counter(), 0
    for combination, num_bins in plan_bins(length_counts, capacity):
        offset = 0
        for length, copies in combination.items():
            yield length, assigned[length], assigned[
                length
            ] + num_bins * copies, sequence_id, copies, offset
            assigned[length] += num_bins * copies
            offset += length * copies
        sequence_id += num_bins


def _number_by_length(chunks: DataFrame) -> DataFrame:
    """Number the chunks of each length from 0, using hash buckets since lengths may be skewed."""
    num_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(chunks.sparkSession)
    bucketed = chunks.select(
        "length",
        pmod(xxhash64(*_CHUNK_KEY_COLUMNS), lit(num_buckets)).alias("bucket"),
        struct(*chunks.drop("sequence_id", "offset").columns).alias("row"),
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    ) - col("count")
    bucket_offsets = (
        bucketed.groupBy("length", "bucket")
        .count()
        .withColumn("before", preceding_count)
    )
    bucket_window = Window.partitionBy("length", "bucket").orderBy(
        *(f"row.{name}" for name in _CHUNK_KEY_COLUMNS)
    )
    return bucketed.join(bucket_offsets, ["length", "bucket"]).select(
        "length",
        "row",
        (col("before") + row_number().over(bucket_window) - 1).alias("number"),
    )


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // capacity)
    doc_index = bounds_to_group_ids(sizes_to_bounds(chunk_counts))
    chunk_index = concat_ranges(0, chunk_counts)
    chunk_lengths = np.minimum(
        doc_lengths[doc_index] - chunk_index * capacity, capacity
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": chunk_index.astype(np.int32),
            "start": chunk_index * capacity,
            "length": chunk_lengths,
            "ids": to_binary_array(token_ids, sizes_to_bounds(chunk_lengths)).cast(
                pa.binary()
            ),
        }
    )
