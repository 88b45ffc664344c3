"""Compare hash bucket members in bounded blocks, keeping only the edges needed for connectivity.

Within a bucket (``cell``), each *host* must be compared with every member. Non-host members need
not be compared with each other. Skewed buckets are split into blocks on both the host and member
sides, so no task holds an entire large bucket and no required pair is missed.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat,
    count,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwatch.scale.joins import join_lookup
from tillwatch.session import get_shuffle_partitions


def assign_blocks(
    members_df: DataFrame,
    weight: Column,
    block_weight: int,
    *,
    may_broadcast: bool = True,
) -> DataFrame:
    """Replicate ``(cell, node, is_host)`` rows to each ``block`` of their bucket that needs them.

    Each side of a block has a total weight of about ``block_weight``. Buckets with a single member
    or no hosts are dropped.

    Args:
        may_broadcast: Whether Spark may broadcast the members or bucket sizes based on its size
            estimates. Disable for exploded rows, which Spark estimates at their pre-explode count.
    """
    bucket_sizes_df = (
        members_df.groupBy("cell")
        .agg(
            count("*").alias("size"),
            ceil(F.sum(when(col("is_host"), weight)) / block_weight).alias(
                "host_parts"
            ),
            ceil(F.sum(weight) / block_weight).alias("member_parts"),
        )
        .filter((col("size") > 1) & col("host_parts").isNotNull())
    )

    def build_assignments(
        own_parts_col: str, other_parts_col: str, as_host: bool
    ) -> Column:
        own_part = pmod(xxhash64("node"), own_parts_col)

        def to_assignment(other_part: Column) -> Column:
            host_part, member_part = (
                (own_part, other_part) if as_host else (other_part, own_part)
            )
            block = host_part * col("member_parts") + member_part
            return struct(block.alias("block"), lit(as_host).alias("as_host"))

        return transform(sequence(lit(0), col(other_parts_col) - 1), to_assignment)

    member_blocks = build_assignments("member_parts", "host_parts", as_host=False)
    all_blocks = concat(
        member_blocks, build_assignments("host_parts", "member_parts", as_host=True)
    )
    lookup_df = bucket_sizes_df if may_broadcast else bucket_sizes_df.hint("merge")
    return join_lookup(members_df, lookup_df, ["cell"], "inner").select(
        "cell",
        "node",
        inline(when(col("is_host"), all_blocks).otherwise(member_blocks)),
    )


def gather_blocks(placed: DataFrame, item: Column) -> DataFrame:
    """Return one row per block: ``cell``, and ``item`` collected into ``hosts`` and ``members``."""
    # Set the partition count explicitly: blocks cost far more to process than their size suggests.
    num_partitions = get_shuffle_partitions(placed.sparkSession)
    return (
        placed.repartition(num_partitions, "cell", "block")
        .groupBy("cell", "block")
        .agg(
            collect_list(when(col("as_host"), item)).alias("hosts"),
            collect_list(when(~col("as_host"), item)).alias("members"),
        )
        .drop("block")
    )


def find_component_roots(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge list's distinct nodes and the minimum node of each's connected component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
    return nodes, nodes[parent]
