"""Queries that build the silver and gold tables and publish them as named views."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans.layers import Layers
from tillwatch.plans.publishing import TABLE_NAMES, Database
from tillwatch.queries import sql
from tillwatch.queries.inputs import open_layers, open_store
from tillwatch.sources.tables import read_bronze

# Close date for the 2023 and 2024 accounting periods.
REPORTING_DATE = date(2025, 1, 31)


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order lines with a recomputed total and a price status."""
    return open_layers(spark, data_dir).silver_order_items


SILVER_ORDER_ITEMS_SQL = f"""
SELECT *,
    {sql.LINE_VALUE}::DECIMAL(21,2) AS expected_linetotal_usd,
    ({sql.LINE_VALUE} - line_total_usd)::DECIMAL(22,2) AS line_total_diff_usd,
    if({sql.IS_MISPRICED}, 'Price Mismatch', 'Ok') AS price_status
FROM bronze_order_items
"""


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders with a recomputed total and a discount status."""
    return open_layers(spark, data_dir).silver_orders


SILVER_ORDERS_SQL = f"""
SELECT *,
    (subtotal_usd - {sql.DISCOUNT_VALUE})::DECIMAL(20,6) AS expected_tota_usd,
    {sql.LEAKAGE}::DECIMAL(21,6) AS discount_diff_usd,
    {sql.DISCOUNT_STATUS} AS discount_status
FROM bronze_orders
"""


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all catalog rows with a recomputed margin and a margin status."""
    return open_layers(spark, data_dir).silver_products


SILVER_PRODUCTS_SQL = f"""
SELECT *,
    (price_usd - cost_usd)::DECIMAL(11,2) AS expected_margin,
    (expected_margin - margin_usd)::DECIMAL(12,2) AS margin_diff_usd,
    {sql.MARGIN_STATUS} AS margin_status
FROM bronze_products
"""


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer master data unchanged."""
    return open_layers(spark, data_dir).silver_customers


SILVER_CUSTOMERS_SQL = "SELECT * FROM bronze_customers"


def gold_revenue_leakage_summary(
    spark: SparkSession, data_dir: str, analysis_date: date | None = None
) -> DataFrame:
    """Compare expected and realized line revenue for the whole company.

    ``analysis_date`` only labels the output row and defaults to today.
    """
    layers = Layers(read_bronze(spark, data_dir), analysis_date=analysis_date)
    return layers.gold_revenue_leakage_summary


GOLD_REVENUE_LEAKAGE_SUMMARY_SQL = f"""
SELECT DATE '{REPORTING_DATE}' AS analysis_date,
    {sql.round_to_cents("due")} AS total_expected_revenue,
    {sql.round_to_cents("billed")} AS total_realized_revenue,
    {sql.round_to_cents("due - billed")} AS revenue_diff,
    {sql.percent("due - billed", "billed")} AS revenue_leakage_pct
FROM (SELECT sum({sql.LINE_VALUE}) AS due, sum(line_total_usd) AS billed FROM bronze_order_items)
"""

_PRODUCT_SALES = f"""(
    SELECT product_id, name AS product_name, category AS product_category,
        sum(quantity)::BIGINT AS units, sum({sql.LINE_VALUE}) AS due,
        sum(line_total_usd) AS billed, sum({sql.LINE_COST}) AS cost
    FROM bronze_order_items JOIN bronze_products USING (product_id)
    GROUP BY ALL
)"""


def gold_product_revenue_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected and realized line revenue per product."""
    return open_layers(spark, data_dir).gold_product_revenue_leakage


GOLD_PRODUCT_REVENUE_LEAKAGE_SQL = f"""
SELECT product_id, product_name, product_category, units AS total_unit_sold,
    due AS expected_revenue, billed AS realized_revenue, due - billed AS revenue_leakage,
    {sql.percent("due - billed", "due")} AS revenue_leakage_pct
FROM {_PRODUCT_SALES}
"""


def gold_margin_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold, revenue, cost and gross profit per product."""
    return open_layers(spark, data_dir).gold_margin_performance


GOLD_MARGIN_PERFORMANCE_SQL = f"""
SELECT product_id, product_name, product_category, units AS total_units_sold,
    billed AS total_revenue, cost AS total_cost, billed - cost AS gross_profit,
    {sql.percent("billed - cost", "billed")} AS gross_margin_pct
FROM {_PRODUCT_SALES}
"""


def gold_discount_abuse_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discount depth, leakage and an abuse flag per acquisition channel."""
    return open_layers(spark, data_dir).gold_discount_abuse_analysis


GOLD_DISCOUNT_ABUSE_ANALYSIS_SQL = f"""
SELECT source, {sql.ABUSE_METRICS} FROM bronze_orders GROUP BY ALL
"""


def gold_customer_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, discounts, leakage and a fixed-threshold risk tier per customer."""
    return open_layers(spark, data_dir).gold_customer_risk_profile


GOLD_CUSTOMER_RISK_PROFILE_SQL = f"SELECT * FROM {sql.risk_profiles()}"


def gold_customer_leakage_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by leakage within each country; the High band is the bottom decile."""
    return open_layers(spark, data_dir).gold_customer_leakage_ranked


GOLD_CUSTOMER_LEAKAGE_RANKED_SQL = (
    f"SELECT * FROM {sql.leakage_ranking('DESC NULLS LAST')}"
)


def publish_layers(
    spark: SparkSession,
    data_dir: str,
    database: str = "tillwatch",
    store_dir: str | None = None,
) -> DataFrame:
    """Write the bronze tables to a database, create the ten views and return all row counts."""
    db = Database(open_store(spark, store_dir), database)
    db.publish(read_bronze(spark, data_dir))
    return db.row_counts()


PUBLISH_LAYERS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS object_name, count(*) AS row_count FROM ({query})"
    for name, query in {
        **{table: f"SELECT * FROM {table}" for table in TABLE_NAMES},
        "silver_orders": SILVER_ORDERS_SQL,
        "silver_order_items": SILVER_ORDER_ITEMS_SQL,
        "silver_products": SILVER_PRODUCTS_SQL,
        "silver_customers": SILVER_CUSTOMERS_SQL,
        "gold_revenue_leakage_summary": GOLD_REVENUE_LEAKAGE_SUMMARY_SQL,
        "gold_product_revenue_leakage": GOLD_PRODUCT_REVENUE_LEAKAGE_SQL,
        "gold_discount_abuse_analysis": GOLD_DISCOUNT_ABUSE_ANALYSIS_SQL,
        "gold_customer_risk_profile": GOLD_CUSTOMER_RISK_PROFILE_SQL,
        "gold_margin_performance": GOLD_MARGIN_PERFORMANCE_SQL,
        "gold_customer_leakage_ranked": GOLD_CUSTOMER_LEAKAGE_RANKED_SQL,
    }.items()
)


def scan_layer(
    spark: SparkSession,
    data_dir: str,
    name: str = "gold_customer_leakage_ranked",
    database: str = "tillwatch",
    store_dir: str | None = None,
) -> DataFrame:
    """Read all rows of the named table or view from a database.

    Existing tables are not overwritten. Only those missing from the store are loaded
    from ``data_dir``.
    """
    db = Database(open_store(spark, store_dir), database)
    db.publish_missing(read_bronze(spark, data_dir))
    return db.read(name)


SCAN_LAYER_SQL = GOLD_CUSTOMER_LEAKAGE_RANKED_SQL
