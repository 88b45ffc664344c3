"""Running sums and ranks over groups that are too large for one task.

A Spark window processes each group in a single task. This module splits each group into range
buckets and applies the window to each bucket separately. A second window, over one summary row
per bucket, supplies the contributions of the preceding and following buckets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lead,
    lit,
    spark_partition_id,
)

from tillwatch.scale.joins import (
    fits_in_one_task,
    join_lookup,
    join_null_safe,
    compute_salt_buckets,
)
from tillwatch.scale.lineage import materialize
from tillwatch.session import get_shuffle_partitions

RANK_BUCKET_WIDTH_USD = 100

_RANGE_BUCKET_COL = "_part"


def add_bucketed_window_columns(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    *,
    running: Mapping[str, Column],
    overall: Mapping[str, Column] | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add window columns using range buckets of similar size, regardless of group skew.

    Args:
        group: Columns to partition the window by. If empty, all rows form one group.
        order: Sort order within a group. It must have no ties.
        running: New columns with the cumulative sum of a non-null expression, including the
            current row.
        overall: New columns with the sum of a non-null expression over the whole group.
        following: New columns with the ``lead`` of a column that increases along ``order``.
    """
    # Spark samples the range boundaries, so materialize to give every consumer the same buckets.
    partitioned = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *group, *order
    )
    bucketed = materialize(
        partitioned.withColumn(_RANGE_BUCKET_COL, spark_partition_id())
    )
    return _apply_window_over_buckets(
        bucketed,
        group,
        order,
        running,
        overall or {},
        following or {},
        part_per_task=True,
    )


def add_rank_counts(df: DataFrame, group: str, amount_col: str) -> DataFrame:
    """Add each row's group size and the number of rows in it with a larger or smaller amount.

    The new columns are ``peers``, ``peers_above`` and ``peers_below``. Nulls rank lowest.
    Heavily tied amounts, such as the zero most customers share, are detected eagerly and salted.
    """
    keys = [group, amount_col]
    amount_counts = df.groupBy(keys).count()
    rank_counts = add_weighted_rank_counts(
        amount_counts, group, amount_col, ties="count"
    ).drop("count")
    hot_keys = (
        {}
        if fits_in_one_task(df)
        else compute_salt_buckets(amount_counts, keys, col("count"))
    )
    return join_lookup(df, rank_counts, keys, null_safe=True, hot=hot_keys)


def add_weighted_rank_counts(
    df: DataFrame, group: str, amount_col: str, ties: str
) -> DataFrame:
    """Like ``add_rank_counts``, for one row per distinct amount with its row count in ``ties``.

    Amounts are whole cents, so a bucket holds at most 10,000 of them.
    """
    bucketed = df.withColumn(
        _RANGE_BUCKET_COL, floor(col(amount_col) / RANK_BUCKET_WIDTH_USD)
    )
    weight = col(ties)
    return _apply_window_over_buckets(
        bucketed,
        [group],
        [amount_col],
        running={"up_to": weight},
        overall={"peers": weight},
        following={},
    ).select(
        *df.columns,
        "peers",
        (col("peers") - col("up_to")).alias("peers_above"),
        (col("up_to") - weight).alias("peers_below"),
    )


def _apply_window_over_buckets(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    running: Mapping[str, Column],
    overall: Mapping[str, Column],
    following: Mapping[str, str],
    part_per_task: bool = False,
) -> DataFrame:
    """Compute window columns within each bucket, then adjust for the group's other buckets.

    ``df`` must have a ``_RANGE_BUCKET_COL`` column that is non-decreasing along ``order``.

    Only groups that span a bucket boundary need adjusting. With ``part_per_task``, bucket IDs
    match shuffle partition IDs. Each bucket then gets its own task, and the adjustments (two rows
    per boundary) are small enough to broadcast.
    """
    keys = [*group, _RANGE_BUCKET_COL]
    sums = {**running, **overall}
    bucket_window = Window.partitionBy(*keys)
    group_window = Window.partitionBy(*group)
    within_bucket = bucket_window.orderBy(*order)
    across_buckets = group_window.orderBy(_RANGE_BUCKET_COL)
    running_window = within_bucket.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    num_partitions = get_shuffle_partitions(df.sparkSession)
    partials = (
        df.repartitionById(num_partitions, _RANGE_BUCKET_COL) if part_per_task else df
    ).select(
        "*",
        *(
            F.sum(expr).over(running_window).alias(name)
            for name, expr in running.items()
        ),
        *(
            F.sum(expr).over(bucket_window).alias(name)
            for name, expr in overall.items()
        ),
        *(
            lead(column).over(within_bucket).alias(name)
            for name, column in following.items()
        ),
    )
    summaries = df.groupBy(*keys).agg(
        *(F.sum(expr).alias(name) for name, expr in sums.items()),
        *(F.min(column).alias(name) for name, column in following.items()),
    )
    adjustment_exprs = {
        **{name: F.sum(name).over(across_buckets) - col(name) for name in running},
        **{name: F.sum(name).over(group_window) - col(name) for name in overall},
        **{name: lead(name).over(across_buckets) for name in following},
    }
    adjustments = summaries.select(
        *keys,
        count("*").over(group_window).alias("_parts"),
        *(expr.alias(f"_outside_{name}") for name, expr in adjustment_exprs.items()),
    ).filter(col("_parts") > 1)
    if part_per_task:
        adjustments = broadcast(adjustments)

    return join_null_safe(partials, adjustments, keys, "left").select(
        *(column for column in df.columns if column != _RANGE_BUCKET_COL),
        *(
            (col(name) + coalesce(f"_outside_{name}", lit(0))).alias(name)
            for name in sums
        ),
        *(coalesce(name, f"_outside_{name}").alias(name) for name in following),
    )
