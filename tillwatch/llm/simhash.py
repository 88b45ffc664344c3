"""Detect near-duplicate documents with SimHash, using a grid join on per-segment bit counts.

A fingerprint is split into 32 two-bit segments and mapped to a point whose coordinates are the
segments' popcounts. Flipping a bit changes one coordinate by one, so the Manhattan distance between
two points is a lower bound on the Hamming distance between their fingerprints.

The axes are partitioned across enough grids that any two points within range are at most one step
apart on at least one grid, where they fall in the same or adjacent cells. These candidate pairs are
filtered by the lower bound over all axes, and then by the exact Hamming distance.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from xxhash import xxh64_intdigest

from tillwatch.llm.arrays import sizes_to_bounds, bounds_to_group_ids, concat_ranges
from tillwatch.llm.batches import map_batches, map_texts, slice_by_weight
from tillwatch.llm.blocks import gather_blocks, assign_blocks, find_component_roots
from tillwatch.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    select_distinct_documents,
)
from tillwatch.scale.components import connected_components
from tillwatch.scale.joins import join_lookup
from tillwatch.scale.lineage import materialize

POINTS_PER_BLOCK = 2_000

_SEED = 42
_SEGMENTS = 32
_LOW_BITS_MASK = 0x5555555555555555
_PAIR_BATCH_SIZE = 1 << 20
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and the ``component_id`` of its group.

    Texts are split on ASCII whitespace, and A-Z are lowercased. A fingerprint bit is set if it is
    set in more than half of the XXH64 hashes of the text's shingles. A text with too few words is
    a single shingle. Null and empty texts have fingerprint 0, so they fall in the same group.

    Fingerprints within Hamming distance ``max_distance`` are linked. Each group is a connected
    component, identified by its smallest ``doc_id``, or null if all of its ids are null.
    """
    fingerprints_df = _fingerprint_documents(docs, shingle_words)
    representatives_df = _find_group_representatives(fingerprints_df, max_distance)
    return join_lookup(fingerprints_df, representatives_df, ["fingerprint"]).select(
        col(DOCUMENT_KEY)["doc_id"].alias("doc_id"),
        "fingerprint",
        col("leader")["doc_id"].alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate to exactly one row per ``simhash_groups`` group, keeping the smallest ``doc_id``."""
    representatives_df = _find_group_representatives(
        _fingerprint_documents(docs, shingle_words), max_distance
    )
    deduped_df = representatives_df.filter(col("first") == col("leader"))
    return select_distinct_documents(
        docs, deduped_df.select(col("leader").alias(DOCUMENT_KEY))
    )


def link_fingerprints(
    distinct_df: DataFrame, max_distance: int, block_points: int = POINTS_PER_BLOCK
) -> DataFrame:
    """Return ``(node, root)`` edges that preserve connectivity without listing every matching pair.

    ``distinct_df`` must be unique on ``fingerprint``.
    """
    if not 0 <= max_distance < _SEGMENTS:
        raise ValueError(f"max_distance must be from 0 to {_SEGMENTS - 1}")
    cells_df = _assign_grid_cells(distinct_df, max_distance)
    assigned_df = assign_blocks(cells_df, lit(1), block_points, may_broadcast=False)
    blocks_df = gather_blocks(assigned_df, col("node")).drop("cell")
    return map_batches(
        blocks_df, partial(_link_blocks, max_distance), "node long, root long"
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        fingerprints = b"".join(
            _compute_simhash(text, shingle_words) for text in encoded
        )
        return pa.array(np.frombuffer(fingerprints, np.int64))

    fingerprint = map_texts(docs.sparkSession, fingerprint_texts, "long")
    return materialize(docs.select(document_key(), fingerprint.alias("fingerprint")))


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _find_group_representatives(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return the smallest document key of each fingerprint (``first``) and its group (``leader``)."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(DOCUMENT_KEY).alias("first"))
    )
    components_df = connected_components(link_fingerprints(distinct_df, max_distance))
    members_df = materialize(
        distinct_df.join(components_df, col("fingerprint") == col("node"))
    )
    representatives_df = members_df.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    mapping_df = join_lookup(members_df, representatives_df, ["component"]).select(
        "fingerprint", "leader"
    )
    return distinct_df.join(mapping_df, "fingerprint", "left").withColumn(
        "leader", coalesce("leader", "first")
    )


def _assign_grid_cells(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """Assign each point to its own cell (``is_host``) and the adjacent lower cells on every grid.

    Of any two adjacent cells one is lower, so points only need to be replicated downwards.
    """
    num_grids = max_distance // 2 + 1
    probes = []
    for grid in range(num_grids):
        axis_masks = [3 << 2 * segment for segment in range(grid, _SEGMENTS, num_grids)]
        probes += [
            (grid, _to_signed_int64(sum(axis_masks)), _to_signed_int64(mask))
            for mask in [0, *axis_masks]
        ]
    probes_sql = ", ".join(
        f"struct({grid}, {grid_mask}L, {mask}L)" for grid, grid_mask, mask in probes
    )
    return (
        distinct_df.selectExpr(
            "fingerprint AS node",
            # Replace each two-bit segment with its popcount.
            f"(fingerprint & {_LOW_BITS_MASK}L ^ fingerprint >>> 1 & {_LOW_BITS_MASK}L)"
            f" | (fingerprint & fingerprint >>> 1 & {_LOW_BITS_MASK}L) << 1 AS point",
            f"inline(array({probes_sql})) AS (grid, axes, axis)",
        )
        .filter("axis = 0 OR point & axis != 0")
        .selectExpr(
            # The right shift decrements the count on this axis: 2 becomes 1, and 1 becomes 0.
            "xxhash64(grid, point & axes & ~axis | (point & axis) >>> 1 & axis) AS cell",
            "node",
            "axis = 0 AS is_host",
        )
    )


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _link_blocks(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hosts, members = (
            column.flatten().to_numpy().view(np.uint64) for column in batch.columns
        )
        host_counts, member_counts = (
            column.value_lengths().to_numpy() for column in batch.columns
        )
        block_ids = bounds_to_group_ids(sizes_to_bounds(host_counts))
        member_offsets = sizes_to_bounds(member_counts)
        host_points = _unary_encode_counts(hosts)
        member_points = _unary_encode_counts(members)
        nodes = roots = hosts[:0]
        for chunk in slice_by_weight(member_counts[block_ids], _PAIR_BATCH_SIZE):
            host_idx = np.repeat(
                np.arange(chunk.start, chunk.stop), member_counts[block_ids[chunk]]
            )
            member_idx = concat_ranges(
                member_offsets[block_ids[chunk]], member_counts[block_ids[chunk]]
            )
            in_range = (
                np.bitwise_count(host_points[host_idx] ^ member_points[member_idx])
                <= max_distance
            )
            left = hosts[host_idx[in_range]]
            right = members[member_idx[in_range]]
            is_match = (left != right) & (
                np.bitwise_count(left ^ right) <= max_distance
            )
            nodes, roots = find_component_roots(
                np.concatenate([nodes, left[is_match]]),
                np.concatenate([roots, right[is_match]]),
            )
        yield pa.record_batch(
            {"node": nodes.view(np.int64), "root": roots.view(np.int64)}
        )


def _unary_encode_counts(fingerprints: np.ndarray) -> np.ndarray:
    """Encode popcounts as 00, 01 and 11, so that Hamming distance equals Manhattan distance."""
    low = fingerprints & _LOW_BITS_MASK
    high = (fingerprints >> 1) & _LOW_BITS_MASK
    return low | high | (low & high) << 1
