"""Unrounded aggregates of audited rows, used by the gold layer and the streaming jobs.

Facts are aggregated before they are joined to customers or the product catalog. This reduces a hot
customer or product key to one row per task before any shuffle, so joins shuffle aggregates instead
of fact rows. Spark prunes any measures that a caller does not use, so they add no cost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tillwatch.functions.money import percent_to_fraction
from tillwatch.functions.rules import is_flagged
from tillwatch.scale.joins import find_hot_keys, join_lookup

_ORDER_SUMS = ("billed", "discount_points", "discount_value", "leakage")
_ORDER_COUNTS = (
    "total_orders",
    "flagged_orders",
    *(f"{name}_terms" for name in _ORDER_SUMS),
)
ORDER_MEASURES = (*_ORDER_COUNTS, *_ORDER_SUMS)


def aggregate_line_totals(audited_items: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate order items by key into ``line_count``, ``units``, ``due`` and ``billed``.

    Each sum ignores nulls independently, so an item with a null quantity still adds to ``billed``.
    """
    return audited_items.groupBy(*keys).agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum("expected_linetotal_usd").alias("due"),
        F.sum("line_total_usd").alias("billed"),
    )


def aggregate_order_totals(audited_orders: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate orders by key into ``total_orders``, ``flagged_orders`` and four sums.

    The sums are ``billed``, ``discount_points`` (summed percentages), ``discount_value`` and
    ``leakage``. Each has a non-null count, ``<sum>_terms``, which is used to compute averages and
    to distinguish a true zero from a sum whose inputs have all been retracted.
    """
    measure_exprs = {
        "billed": col("total_usd"),
        "discount_points": col("discount_pct"),
        "discount_value": col("subtotal_usd")
        * percent_to_fraction(col("discount_pct")),
        "leakage": col("discount_diff_usd"),
    }
    return audited_orders.groupBy(*keys).agg(
        count("*").alias("total_orders"),
        count_if(is_flagged()).alias("flagged_orders"),
        *(count(measure_exprs[name]).alias(f"{name}_terms") for name in _ORDER_SUMS),
        *(F.sum(measure_exprs[name]).alias(name) for name in _ORDER_SUMS),
    )


def build_order_rollup_exprs() -> list[Column]:
    """Return expressions that roll up ``aggregate_order_totals`` output to a coarser grain."""
    sum_exprs = (
        when(F.sum(f"{name}_terms") != 0, F.sum(name)).cast("decimal(38,6)").alias(name)
        for name in _ORDER_SUMS
    )
    return [*(F.sum(name).alias(name) for name in _ORDER_COUNTS), *sum_exprs]


def scale_order_totals(totals: DataFrame, factor: Column | int) -> DataFrame:
    """Multiply every order measure by ``factor``. A factor of -1 produces a retraction."""
    return totals.withColumns({name: col(name) * factor for name in ORDER_MEASURES})


def join_catalog(product_totals: DataFrame, products: DataFrame) -> DataFrame:
    """Join per-product ``aggregate_line_totals`` output to the catalog and add ``cost``.

    Equivalent to inner joining order items to the catalog before aggregating: a duplicated catalog
    row counts its items twice, and items with no matching product are dropped.
    """
    catalog_entries = products.groupBy(
        "product_id",
        col("name").alias("product_name"),
        col("category").alias("product_category"),
    ).agg(count("*").alias("copies"), F.sum("cost_usd").alias("unit_costs"))
    hot_keys = find_hot_keys(products, ["product_id"])
    return join_lookup(
        catalog_entries, product_totals, ["product_id"], "inner", hot=hot_keys
    ).select(
        "product_id",
        "product_name",
        "product_category",
        *(
            (col(name) * col("copies")).alias(name)
            for name in ("units", "due", "billed")
        ),
        (col("unit_costs") * col("units")).alias("cost"),
    )


def join_customers(customer_totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Join per-customer ``aggregate_order_totals`` output to customers, adding ``country``.

    Equivalent to inner joining orders to customers before aggregating, including any fan-out from
    duplicate customer rows.
    """
    customer_countries = customers.groupBy("customer_id", "country").agg(
        count("*").alias("copies")
    )
    joined = customer_countries.join(customer_totals, "customer_id")
    return scale_order_totals(joined, col("copies")).drop("copies")
