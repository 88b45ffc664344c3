"""Approximate aggregations using bounded-size sketches, built per task and merged by Spark.

Sketches of orders and lines are merged in two stages. With a single stage, the final task for a
large group would receive a sketch from every task that scanned the table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    grouping_id,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    percentile_approx,
    rint,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from tillwatch.functions import rules
from tillwatch.functions.clock import to_month_start
from tillwatch.operators.gold import ACCOUNT_KEY
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy
from tillwatch.scale.joins import join_lookup
from tillwatch.scale.lineage import materialize

_NUM_MERGE_BUCKETS = 256
_MICROS_PER_UNIT = 1_000_000
# With 2**14 entries, quantiles and distinct counts are exact up to that many values. Above that,
# the rank error is within 0.02% and distinct counts have a standard error of 0.8%.
_LG_NOMINAL_ENTRIES = 14
# Frequent product counts are overestimated by at most 0.03% of all lines.
_MAX_PRODUCTS_TRACKED = 10_000
# Each country is summarized by 2**8 - 1 quantiles, each with a rank error of at most 1 / 2,000.
_LG_NUM_QUANTILES = 8
_QUANTILE_ACCURACY = 2_000


def estimate_leakage_quantiles(
    audited_orders: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Estimate leakage quantiles of under-billed orders per channel.

    Each quantile is an observed value, not an interpolated one.
    """
    leakage_micros = (col("discount_diff_usd") * _MICROS_PER_UNIT).cast("long")
    sketch_size = 2**_LG_NOMINAL_ENTRIES
    merged_sketch = kll_merge_agg_bigint("sketch", sketch_size)
    probabilities = lit([percentile / 100 for percentile in percentiles])
    channel_quantiles = (
        _add_merge_bucket(audited_orders.filter(rules.is_under_billed(policy)))
        .groupBy("source", "merger")
        .agg(
            count("*").alias("orders"),
            kll_sketch_agg_bigint(leakage_micros, sketch_size).alias("sketch"),
        )
        .groupBy("source")
        .agg(
            F.sum("orders").alias("under_billed_orders"),
            kll_sketch_get_quantile_bigint(merged_sketch, probabilities).alias(
                "quantiles"
            ),
        )
    )
    quantiles_usd = {
        f"p{percentile}_usd": col("quantiles")[index].cast("decimal(21,0)")
        / _MICROS_PER_UNIT
        for index, percentile in enumerate(percentiles)
    }
    return channel_quantiles.withColumns(
        {name: amount.cast("decimal(21,6)") for name, amount in quantiles_usd.items()}
    ).drop("quantiles")


def build_affected_customer_sketches(audited_orders: DataFrame) -> DataFrame:
    """Count flagged orders and build a sketch of their distinct customers, per month and channel.

    A merged theta sketch depends only on the set of ids, so input order and duplicates have no effect.
    """
    flagged_orders = audited_orders.dropna(subset=["customer_id", "order_time"]).filter(
        rules.is_flagged()
    )
    return (
        _add_merge_bucket(flagged_orders)
        .groupBy(to_month_start("order_time").alias("order_month"), "source", "merger")
        .agg(
            count("*").alias("orders"),
            theta_sketch_agg("customer_id", _LG_NOMINAL_ENTRIES).alias("sketch"),
        )
        .groupBy("order_month", "source")
        .agg(
            F.sum("orders").alias("flagged_orders"),
            theta_union_agg("sketch", _LG_NOMINAL_ENTRIES).alias("customers"),
        )
    )


def affected_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct affected customers by month and channel, by each separately, and overall.

    ``sketches`` is the output of ``build_affected_customer_sketches``.
    """
    grains = array(*map(lit, ("month_source", "month", "source", "all")))
    merged_sketch = theta_union_agg("customers", _LG_NOMINAL_ENTRIES)
    return (
        sketches.cube("order_month", "source")
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            F.sum("flagged_orders").alias("flagged_orders"),
            theta_sketch_estimate(merged_sketch).alias("affected_customers"),
        )
        .select(
            "grain", "order_month", "source", "flagged_orders", "affected_customers"
        )
    )


def find_frequent_mismatch_products(
    audited_items: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return products with at least ``min_share`` of all mispriced lines, with estimated counts.

    The sketch never underestimates, so there are no false negatives.
    """
    if not 10 / _MAX_PRODUCTS_TRACKED <= min_share <= 1:
        raise ValueError(
            f"a share of {min_share} is outside what the sketch can resolve"
        )
    top_k = int(2 / min_share)
    mispriced_items = audited_items.filter(col("price_status") == rules.PRICE_MISMATCH)
    partial_sketches = (
        _add_merge_bucket(mispriced_items.filter(col("product_id").isNotNull()))
        .groupBy("merger")
        .agg(
            count("*").alias("lines"),
            expr(f"approx_top_k_accumulate(product_id, {_MAX_PRODUCTS_TRACKED})").alias(
                "sketch"
            ),
        )
    )
    # Group by a constant so that empty input yields no rows rather than an empty sketch.
    merged = partial_sketches.groupBy(lit(True).alias("everything")).agg(
        F.sum("lines").alias("all_mismatches"),
        expr(f"approx_top_k_combine(sketch, {_MAX_PRODUCTS_TRACKED})").alias("sketch"),
    )
    top_products = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return merged.select(
        top_products.alias("product_id", "mismatch_lines"), "all_mismatches"
    ).filter(col("mismatch_lines") / col("all_mismatches") >= min_share)


def estimate_leakage_percentiles(
    customers: DataFrame, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Approximate the percentile and risk band of ``gold.build_leakage_ranking`` without a sort.

    Percentiles are accurate to within half a point. Each country is summarized by evenly spaced
    quantiles, and each customer is located among them by binary search. ``customers`` is read more
    than once.
    """
    num_quantiles = 2**_LG_NUM_QUANTILES - 1
    probabilities = [(i + 0.5) / num_quantiles for i in range(num_quantiles)]
    leakage_as_double = coalesce(
        col("total_leakage").cast("double"), lit(float("-inf"))
    )
    with_leakage = customers.withColumn("level", leakage_as_double)
    leakage = col("level")
    country_quantiles = with_leakage.groupBy("country").agg(
        count("*").alias("peers"),
        percentile_approx(leakage, probabilities, _QUANTILE_ACCURACY).alias("marks"),
    )
    bucketed = join_lookup(
        with_leakage.select(
            *ACCOUNT_KEY, "total_leakage", leakage, lit(0).alias("passed")
        ),
        materialize(country_quantiles),
        ["country"],
        null_safe=True,
    )
    bucket_index = col("passed")
    for step in (2**power for power in reversed(range(_LG_NUM_QUANTILES))):
        is_at_or_above_quantile = get("marks", bucket_index + step - 1) <= leakage
        bucketed = bucketed.withColumn(
            "passed",
            when(is_at_or_above_quantile, bucket_index + step).otherwise(bucket_index),
        )

    # Rounding to an integer count makes the estimate exact when customers are fewer than quantiles.
    other_count = col("peers") - 1
    preceding_count = least(
        rint(col("peers") * (num_quantiles - bucket_index) / num_quantiles), other_count
    )
    denominator = greatest(other_count, lit(1))
    return bucketed.select(
        *ACCOUNT_KEY,
        "total_leakage",
        (100 * preceding_count / denominator).alias("leakage_percentile"),
        rules.percentile_band(preceding_count, denominator, policy).alias(
            "risk_category"
        ),
    )


def _add_merge_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("merger", spark_partition_id() % _NUM_MERGE_BUCKETS)
