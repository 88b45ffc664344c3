"""Discounts and under-billing by acquisition channel.

Window functions here run over one row per channel and day or month, so partition size is bounded
by the date range regardless of a channel's order volume.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    grouping_id,
    lag,
    lit,
    unix_date,
    when,
)

from tillwatch.functions.clock import to_day, to_month_start
from tillwatch.functions.money import coalesce_zero, safe_divide, round_amount, total
from tillwatch.functions.rules import is_under_billed
from tillwatch.functions.text import normalize_case_and_accents
from tillwatch.operators.gold import discount_abuse
from tillwatch.operators.totals import build_order_rollup_exprs, aggregate_order_totals
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy

CUBE_DIMENSIONS = ("source", "country", "device", "payment_method")


def compute_abuse_by_normalized_source(
    audited_orders_df: DataFrame, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute discount abuse per channel, merging sources that differ only in case or accents.

    Each channel is labeled with the spelling that sorts first in code point order.
    """
    channels_df = (
        aggregate_order_totals(audited_orders_df, "source")
        .groupBy(normalize_case_and_accents("source").alias("channel"))
        .agg(F.min("source").alias("source"), *build_order_rollup_exprs())
    )
    return discount_abuse(channels_df, policy=policy)


def build_abuse_cube(
    audited_orders_df: DataFrame,
    dimensions: Sequence[str] = CUBE_DIMENSIONS,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute discount abuse for every combination of the dimensions.

    ``rolled_up`` is the grouping id: a bitmask of the dimensions that a row aggregates over, with
    the first dimension as the most significant bit. Orders are pre-aggregated to the finest grain,
    so the cube expands those totals rather than individual orders.
    """
    cube_df = (
        aggregate_order_totals(audited_orders_df, *dimensions)
        .cube(*dimensions)
        .agg(grouping_id().cast("int").alias("rolled_up"), *build_order_rollup_exprs())
    )
    return discount_abuse(cube_df, ["rolled_up", *dimensions], policy)


def compute_monthly_trend(audited_orders_df: DataFrame) -> DataFrame:
    """Compute under- and over-billing per channel and month.

    Also adds the running total and month-over-month change of net leakage. The change is null if
    the previous calendar month had no orders.
    """
    leakage = col("discount_diff_usd")
    net_leakage = col("net_leakage_usd")
    month = col("order_month")
    monthly_df = (
        audited_orders_df.filter(col("order_time").isNotNull())
        .groupBy("source", to_month_start("order_time").alias("order_month"))
        .agg(
            count("*").alias("total_orders"),
            total(when(leakage > 0, leakage)).alias("under_billed_usd"),
            total(when(leakage < 0, -leakage)).alias("over_billed_usd"),
            total(leakage).alias("net_leakage_usd"),
        )
    )
    channel_window = Window.partitionBy("source").orderBy(month)
    is_consecutive_month = lag(month).over(channel_window) == add_months(month, -1)
    return monthly_df.withColumns(
        {
            "change_usd": when(
                is_consecutive_month,
                net_leakage - lag(net_leakage).over(channel_window),
            ),
            "running_leakage_usd": F.sum(net_leakage).over(channel_window),
        }
    )


def compute_daily_under_billing(
    audited_orders_df: DataFrame, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute total orders, under-billed orders and unrounded ``shortfall`` per channel and day."""
    under_billed = is_under_billed(policy)
    return (
        audited_orders_df.filter(col("order_time").isNotNull())
        .groupBy("source", to_day("order_time").alias("order_date"))
        .agg(
            count("*").alias("total_orders"),
            count_if(under_billed).alias("under_billed_orders"),
            coalesce_zero(F.sum(when(under_billed, col("discount_diff_usd")))).alias(
                "shortfall"
            ),
        )
    )


def detect_daily_spikes(
    daily_df: DataFrame,
    baseline_days: int = 28,
    spike_factor: int = 5,
    floor_usd: Decimal = Decimal(100),
) -> DataFrame:
    """Return days whose shortfall exceeds ``floor_usd`` and ``spike_factor`` times the baseline.

    ``daily_df`` is the output of ``compute_daily_under_billing``. The baseline is the mean over the
    preceding ``baseline_days`` calendar days. A channel with no orders in that window has no
    baseline and is not flagged.
    """
    baseline_window = (
        Window.partitionBy("source")
        .orderBy(unix_date("order_date"))
        .rangeBetween(-baseline_days, -1)
    )
    shortfall = col("shortfall")
    recent_shortfall = col("recent_shortfall")
    return (
        daily_df.withColumn("recent_shortfall", F.sum(shortfall).over(baseline_window))
        .filter(
            (shortfall > floor_usd)
            & (shortfall * baseline_days > recent_shortfall * spike_factor)
        )
        .select(
            "source",
            "order_date",
            "total_orders",
            round_amount(shortfall).alias("under_billed_usd"),
            safe_divide(recent_shortfall, lit(baseline_days)).alias("baseline_usd"),
        )
    )
