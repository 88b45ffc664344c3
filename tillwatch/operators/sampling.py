"""Deterministic sampling of orders for manual review."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, xxhash64

from tillwatch.functions.money import round_amount, integer_divide
from tillwatch.scale.joins import join_null_safe
from tillwatch.scale.windows import add_bucketed_window_columns


def draw_stratified_sample(
    audited_orders: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Sample order ids without replacement, stratified by channel and discount status.

    The rows with the smallest hashes are selected, so the sample depends on the seed but not on row
    order. Each task emits only its top ``per_stratum`` rows per stratum, which avoids shuffling an
    entire stratum to one task.
    """
    stratum_cols = ["source", "discount_status"]
    population = audited_orders.select(*stratum_cols, "order_id").distinct()
    stratum_sizes = population.groupBy(stratum_cols).agg(
        count("*").alias("stratum_size")
    )
    hash_window = Window.partitionBy(stratum_cols).orderBy(
        xxhash64(lit(seed), *stratum_cols, "order_id"), "order_id"
    )
    ranked = population.select(
        *stratum_cols, row_number().over(hash_window).alias("draw_no"), "order_id"
    )
    return join_null_safe(
        ranked.filter(col("draw_no") <= per_stratum), stratum_sizes, stratum_cols
    )


def draw_monetary_unit_sample(
    orders: DataFrame, interval_usd: int = 10_000, start_usd: int = 5_000
) -> DataFrame:
    """Select the orders containing every ``interval_usd``-th dollar of the running total by order id.

    Selection probability is proportional to order value, taken as the highest total among the
    order's rows.
    """
    if not 0 < start_usd <= interval_usd:
        raise ValueError("the first selection point must lie within the first interval")

    def count_selection_points(amount: Column) -> Column:
        return integer_divide(
            amount.cast("long") + (interval_usd - start_usd), interval_usd
        )

    billed = col("billed_usd")
    cumulative = col("cumulative_usd")
    order_values = (
        orders.filter(col("total_usd") > 0)
        .groupBy("order_id")
        .agg(F.max("total_usd").alias("billed_usd"))
    )
    running_totals = add_bucketed_window_columns(
        order_values, [], ["order_id"], running={"cumulative_usd": billed}
    )
    return running_totals.select(
        "order_id",
        billed,
        round_amount(cumulative).alias("cumulative_usd"),
        (
            count_selection_points(cumulative)
            - count_selection_points(cumulative - billed)
        ).alias("hits"),
    ).filter(col("hits") > 0)
