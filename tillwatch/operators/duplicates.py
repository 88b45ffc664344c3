"""Detect duplicate order lines and possible double charges."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lag, sequence, when

from tillwatch.functions.clock import time_bucket
from tillwatch.functions.money import total
from tillwatch.schemas import ORDER_ITEMS

_WINDOWS_PER_TIME_BUCKET = 12


def find_duplicate_lines(items_df: DataFrame) -> DataFrame:
    """Return orders that contain identical lines, with the count and value of the duplicates."""
    distinct_lines_df = (
        items_df.filter(col("order_id").isNotNull())
        .groupBy(*ORDER_ITEMS.columns)
        .agg(count("*").alias("copies"))
    )
    duplicate_count = col("copies") - 1
    return (
        distinct_lines_df.groupBy("order_id")
        .agg(
            F.sum("copies").alias("line_count"),
            F.sum(duplicate_count).alias("extra_lines"),
            total(
                when(duplicate_count > 0, duplicate_count * col("line_total_usd"))
            ).alias("extra_billed_usd"),
        )
        .filter(col("extra_lines") > 0)
    )


def find_double_charges(
    orders_df: DataFrame, max_gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Return charges made within ``max_gap`` after another order with the same customer and amount.

    The window is also partitioned by time bucket to limit skew from busy accounts. A charge near
    the end of a bucket is replicated into the next one, where it can be matched as a predecessor
    but is not itself reported.
    """
    order_time = col("order_time")
    charges_df = (
        orders_df.select("order_id", "customer_id", order_time, "total_usd")
        .filter(
            col("customer_id").isNotNull()
            & order_time.isNotNull()
            & (col("total_usd") > 0)
        )
        .distinct()
    )
    bucket_width = max_gap * _WINDOWS_PER_TIME_BUCKET
    original_bucket = time_bucket(order_time, bucket_width)
    bucketed_df = charges_df.withColumn(
        "slot",
        explode(
            sequence(original_bucket, time_bucket(order_time + max_gap, bucket_width))
        ),
    )
    charge_window = Window.partitionBy("customer_id", "total_usd", "slot").orderBy(
        order_time, "order_id"
    )
    with_previous_df = bucketed_df.withColumns(
        {
            "previous_order_id": lag("order_id").over(charge_window),
            "previous_order_time": lag(order_time).over(charge_window),
        }
    )
    return with_previous_df.filter(
        (col("previous_order_id") != col("order_id"))
        & (col("previous_order_time") >= order_time - max_gap)
        & (col("slot") == original_bucket)
    ).drop("slot")
