"""Audit samples for manual review and approximate metrics computed from sketches."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import sampling, sketches
from tillwatch.queries.inputs import open_layers, open_store
from tillwatch.sources.tables import read_bronze

CUSTOMER_SKETCHES = "affected_customer_sketches"


def audit_sample_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic stratified sample of 20 order IDs per channel and discount status."""
    return sampling.draw_stratified_sample(open_layers(spark, data_dir).silver_orders)


def monetary_unit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a monetary unit sample of orders with a sampling interval of $10,000 billed."""
    return sampling.draw_monetary_unit_sample(read_bronze(spark, data_dir).orders)


MONETARY_UNIT_SAMPLE_SQL = """
WITH laid_out AS (
    SELECT order_id, max(total_usd) AS billed_usd,
        sum(max(total_usd)) OVER (ORDER BY order_id) AS cumulative_usd
    FROM bronze_orders GROUP BY order_id HAVING billed_usd > 0
)
SELECT *, (
    (floor(cumulative_usd)::HUGEINT + 5000) // 10000
    - (floor(cumulative_usd - billed_usd)::HUGEINT + 5000) // 10000
)::BIGINT AS hits
FROM laid_out WHERE hits > 0
"""


def approx_leakage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of under-billing per channel."""
    return sketches.estimate_leakage_quantiles(
        open_layers(spark, data_dir).silver_orders
    )


def approx_affected_customers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store monthly sketches and use them to estimate distinct customers with flagged orders."""
    monthly_sketches = sketches.build_affected_customer_sketches(
        open_layers(spark, data_dir).silver_orders
    )
    with open_store(spark, store_dir).commit() as txn:
        stored_sketches = txn.replace(CUSTOMER_SKETCHES, monthly_sketches)
    return sketches.affected_customers(stored_sketches)


def approx_frequent_mismatch_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that each account for at least 0.5% of all mispriced line items."""
    return sketches.find_frequent_mismatch_products(
        open_layers(spark, data_dir).silver_order_items
    )


def approx_customer_leakage_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's leakage percentile and band within their country."""
    return sketches.estimate_leakage_percentiles(
        open_layers(spark, data_dir).customer_leakage
    )
