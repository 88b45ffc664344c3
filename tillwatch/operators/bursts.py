"""Detect bursts: several discounted orders from one customer in quick succession.

An *event* is a customer's order at one timestamp. A *run* is a session of closely spaced events,
with the event count stored in ``sightings``. Runs can be merged without rereading their events.
An order that was resent with different timestamps has several events, and only those few events
are needed to derive the distinct order count.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, sequence, unix_date

from tillwatch.functions.clock import to_day, time_bucket
from tillwatch.scale.joins import join_lookup

BURST_KEY = ("customer_id", "first_order_time")


@dataclass(frozen=True)
class BurstRule:
    """A burst has at least ``min_orders`` distinct orders, each within ``gap`` of the previous."""

    gap: timedelta = timedelta(minutes=30)
    min_orders: int = 3


def select_discounted_orders(orders_df: DataFrame) -> DataFrame:
    """Select the columns needed for burst detection from discounted orders, dropping null rows."""
    return (
        orders_df.select("customer_id", "order_id", "order_time", "discount_pct")
        .filter(col("discount_pct") > 0)
        .dropna()
    )


def merge_runs(runs_df: DataFrame, rule: BurstRule = BurstRule()) -> DataFrame:
    """Merge each customer's runs that overlap or are at most ``rule.gap`` apart.

    ``runs_df`` has the columns ``customer_id``, ``first_order_time``, ``last_order_time``,
    ``sightings`` and ``max_discount_pct``.

    Runs that start in the same gap-sized time bucket always merge. They are pre-aggregated, so a
    customer's window partition holds at most one row per bucket.
    """
    agg_exprs = (
        F.min("first_order_time").alias("first_order_time"),
        F.max("last_order_time").alias("last_order_time"),
        F.sum("sightings").alias("sightings"),
        F.max("max_discount_pct").alias("max_discount_pct"),
    )
    start_time = col("first_order_time")
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    preceding_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_end_time = F.max("last_order_time").over(preceding_window)
    return (
        runs_df.groupBy("customer_id", time_bucket(start_time, rule.gap).alias("slot"))
        .agg(*agg_exprs)
        .withColumn("after_pause", previous_end_time < start_time - rule.gap)
        .withColumn("run", count_if("after_pause").over(customer_window))
        .groupBy("customer_id", "run")
        .agg(*agg_exprs)
        .drop("run")
    )


def explode_runs_by_day(runs_df: DataFrame) -> DataFrame:
    """Explode each run into one row per ``day`` that it spans."""
    first_day, last_day = (
        unix_date(to_day(column)) for column in ("first_order_time", "last_order_time")
    )
    return runs_df.select(explode(sequence(first_day, last_day)).alias("day"), "*")


def find_bursts(
    daily_runs_df: DataFrame, resent_df: DataFrame, rule: BurstRule
) -> DataFrame:
    """Return the runs with at least ``rule.min_orders`` distinct orders.

    Args:
        daily_runs_df: Output of ``explode_runs_by_day``.
        resent_df: All events on those days, with their ``day``, for orders with multiple events.
    """
    run_columns = [*BURST_KEY, "last_order_time", "max_discount_pct"]
    is_within_run = col("order_time").between(
        col("first_order_time"), col("last_order_time")
    )
    count_adjustments_df = (
        join_lookup(resent_df, daily_runs_df, ["day", "customer_id"], "inner")
        .filter(is_within_run)
        .groupBy(*run_columns, "order_id")
        .agg((1 - count("*")).alias("sightings"))
    )
    return (
        daily_runs_df.drop("day")
        .distinct()
        .unionByName(count_adjustments_df.drop("order_id"))
        .groupBy(run_columns)
        .agg(F.sum("sightings").alias("total_orders"))
        .filter(col("total_orders") >= rule.min_orders)
        .select(*BURST_KEY, "last_order_time", "total_orders", "max_discount_pct")
    )
