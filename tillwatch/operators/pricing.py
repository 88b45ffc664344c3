"""Audits of charged prices: deviations from catalog list prices and statistical outliers."""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from tillwatch.functions.money import coalesce_zero, safe_divide, total, integer_divide
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy
from tillwatch.scale.joins import find_hot_keys, join_lookup
from tillwatch.scale.lineage import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)
from tillwatch.schemas import AMOUNT_TYPE


def get_list_prices(products: DataFrame) -> DataFrame:
    """Return the highest catalog price per product, omitting products with no price."""
    priced_products = products.filter(col("price_usd").isNotNull())
    return priced_products.groupBy("product_id").agg(
        F.max("price_usd").alias("list_price_usd")
    )


def compute_list_price_deviations(
    items: DataFrame, products: DataFrame, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count the lines sold below and above list price per product, and sum the differences."""
    sales_by_price = (
        items.dropna(subset=["product_id", "unit_price_usd"])
        .filter(col("quantity") > 0)
        .groupBy("product_id", "unit_price_usd")
        .agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"))
    )
    join_keys = ["product_id"]
    line_count = col("lines")
    units = col("units")
    markdown = col("list_price_usd") - col("unit_price_usd")
    is_below_list = markdown > policy.tolerance_usd
    is_above_list = -markdown > policy.tolerance_usd
    return (
        join_lookup(
            sales_by_price,
            get_list_prices(products),
            join_keys,
            "inner",
            hot=find_hot_keys(items, join_keys),
        )
        .groupBy("product_id", "list_price_usd")
        .agg(
            F.sum(line_count).alias("line_count"),
            coalesce_zero(F.sum(when(is_below_list, line_count))).alias("lines_below"),
            coalesce_zero(F.sum(when(is_above_list, line_count))).alias("lines_above"),
            total(when(is_below_list, markdown * units)).alias("below_list_usd"),
            total(when(is_above_list, -markdown * units)).alias("above_list_usd"),
        )
    )


def clip_price_outliers(items: DataFrame, deviations: int = 3) -> DataFrame:
    """Compute each product's typical price by iterative sigma clipping.

    Each iteration removes all prices more than ``deviations`` population standard deviations from
    the mean of the remaining prices, until no outliers are left. ``items`` is scanned once and
    aggregated to a count per product and price. Later iterations read only the remaining prices of
    products that had outliers in the previous iteration.
    """
    if deviations < 1:
        raise ValueError("less than one standard deviation could remove every price")
    prices = materialize(
        items.filter(col("product_id").isNotNull() & (col("unit_price_usd") > 0))
        .groupBy(
            "product_id",
            (col("unit_price_usd") * 100).cast("decimal(10,0)").alias("cents"),
        )
        .agg(F.count("*").alias("lines"))
    )
    hot_keys = find_hot_keys(prices, ["product_id"])
    moments_by_iteration = []
    for iteration in count():
        moments, metrics = materialize_with_metrics(
            _price_moments(prices, deviations), unsettled=count_if("has_outliers")
        )
        moments_by_iteration.append(moments.withColumn("passes_before", lit(iteration)))
        if not metrics["unsettled"]:
            break
        previous_prices = prices
        prices = materialize(
            join_lookup(
                previous_prices,
                moments.filter("has_outliers"),
                ["product_id"],
                "inner",
                hot=hot_keys,
            )
            .filter(~_is_outlier(col("cents"), deviations))
            .select(*previous_prices.columns)
        )
        release_materialized(previous_prices)

    # A product's count, sum and range shrink with each iteration, so min/max yield the final values.
    return (
        reduce(DataFrame.unionByName, moments_by_iteration)
        .groupBy("product_id")
        .agg(
            F.max("n").alias("line_count"),
            F.max("passes_before").alias("rounds"),
            (F.max("n") - F.min("n")).alias("outlier_lines"),
            safe_divide(F.min("cent_sum"), F.min("n") * 100)
            .cast(AMOUNT_TYPE)
            .alias("usual_price_usd"),
            (F.max("lowest") / 100).cast(AMOUNT_TYPE).alias("min_price_usd"),
            (F.min("highest") / 100).cast(AMOUNT_TYPE).alias("max_price_usd"),
        )
    )


def _price_moments(prices: DataFrame, deviations: int) -> DataFrame:
    """Compute integer price moments per product and flag products that have outliers.

    The mean is ``center + excess / n``, and ``spread`` is the sum of squared deviations from
    ``center``.
    """
    cents, line_count = col("cents"), col("lines")
    n, cent_sum = col("n"), col("cent_sum")
    excess = cent_sum % n
    center = ((cent_sum - excess) / n).cast("decimal(10,0)")
    raw_moments = prices.groupBy("product_id").agg(
        F.sum(line_count).alias("n"),
        F.sum(line_count * cents).alias("cent_sum"),
        F.sum(line_count * (cents * cents)).alias("squares"),
        F.min(cents).alias("lowest"),
        F.max(cents).alias("highest"),
    )
    centered_moments = raw_moments.withColumns(
        {
            "center": center,
            "excess": excess,
            "spread": col("squares") - center * (cent_sum + excess),
        }
    )
    return centered_moments.drop("squares").withColumn(
        "has_outliers",
        _is_outlier(col("lowest"), deviations)
        | _is_outlier(col("highest"), deviations),
    )


def _is_outlier(cents: Column, deviations: int) -> Column:
    """Test ``(cents - mean)**2 > deviations**2 * variance`` using exact integer arithmetic.

    With ``d = cents - center`` and ``k = deviations**2``, this is equivalent to
    ``k * spread - n * d**2 + 2 * d * excess < (k + 1) * excess**2 / n``. The left side is an integer,
    so the right side can be rounded up. No term exceeds 38 digits, even with trillions of lines.
    """
    n = col("n")
    excess = col("excess")
    k = deviations**2
    distance = cents - col("center")
    lhs = k * col("spread") - n * (distance * distance) + 2 * distance * excess
    return lhs < integer_divide((k + 1) * excess * excess + n - 1, n)
