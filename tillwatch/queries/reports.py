"""Standard reports built on the gold layer."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import reports
from tillwatch.plans.layers import Layers
from tillwatch.queries import sql
from tillwatch.queries.inputs import open_layers
from tillwatch.queries.layers import (
    GOLD_CUSTOMER_LEAKAGE_RANKED_SQL,
    GOLD_MARGIN_PERFORMANCE_SQL,
)
from tillwatch.sources.tables import read_bronze

_MARGIN_SUBQUERY = f"({GOLD_MARGIN_PERFORMANCE_SQL})"
_RANKING_SUBQUERY = f"({GOLD_CUSTOMER_LEAKAGE_RANKED_SQL})"


def high_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers in the High fixed-threshold tier, sorted by leakage descending."""
    return reports.high_risk_customers(
        open_layers(spark, data_dir).gold_customer_risk_profile
    )


HIGH_RISK_CUSTOMERS_SQL = f"""
SELECT * FROM {sql.risk_profiles()} WHERE risk_category = 'High'
ORDER BY total_dis_leakage DESC, customer_id, country NULLS FIRST
"""


def loss_making_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose total cost exceeds their total revenue."""
    return reports.get_loss_making_products(
        open_layers(spark, data_dir).gold_margin_performance
    )


LOSS_MAKING_PRODUCTS_SQL = (
    f"SELECT * FROM {_MARGIN_SUBQUERY} WHERE total_cost > total_revenue"
)


def low_margin_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with a gross margin below ten percent, sorted by margin ascending."""
    return reports.low_margin_products(
        open_layers(spark, data_dir).gold_margin_performance
    )


LOW_MARGIN_PRODUCTS_SQL = f"""
SELECT product_name, product_category, total_revenue, gross_margin_pct
FROM {_MARGIN_SUBQUERY} WHERE gross_margin_pct < 10
ORDER BY gross_margin_pct, product_id, product_name NULLS FIRST, product_category NULLS FIRST
"""


def margin_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum and mean gross margin across products with sales."""
    return reports.get_margin_distribution(
        open_layers(spark, data_dir).gold_margin_performance
    )


MARGIN_DISTRIBUTION_SQL = f"""
SELECT min(margin) AS min_margin, max(margin) AS max_margin,
    {sql.divide_rounded("sum(margin)", "count(margin)")} AS avg_margin
FROM (SELECT gross_margin_pct AS margin FROM {_MARGIN_SUBQUERY})
"""


def top_profit_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by gross profit."""
    return reports.top_profit_products(
        open_layers(spark, data_dir).gold_margin_performance
    )


TOP_PROFIT_PRODUCTS_SQL = f"""
SELECT product_name, gross_profit FROM {_MARGIN_SUBQUERY}
ORDER BY gross_profit DESC NULLS LAST, product_id,
    product_name NULLS FIRST, product_category NULLS FIRST
LIMIT 10
"""


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gold revenue summed over products with silver revenue summed over order lines."""
    layers = Layers(read_bronze(spark, data_dir), share_totals=True)
    return reports.reconcile_revenue(
        layers.gold_margin_performance, layers.product_totals
    )


REVENUE_RECONCILIATION_SQL = """
SELECT
    (SELECT sum(line_total_usd) FROM bronze_order_items JOIN bronze_products USING (product_id))
        AS gold_revenue,
    (SELECT sum(line_total_usd) FROM bronze_order_items) AS silver_revenue
"""


def ranked_high_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers in the High percentile band of their country's ranking."""
    return reports.filter_high_risk(
        open_layers(spark, data_dir).gold_customer_leakage_ranked
    )


RANKED_HIGH_RISK_CUSTOMERS_SQL = (
    f"SELECT * FROM {_RANKING_SUBQUERY} WHERE risk_category = 'High'"
)


def risk_distribution_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by country and percentile band."""
    return reports.risk_distribution_by_country(
        open_layers(spark, data_dir).leakage_standings
    )


RISK_DISTRIBUTION_BY_COUNTRY_SQL = f"""
SELECT country, risk_category, count(*) AS customer_count FROM {_RANKING_SUBQUERY}
GROUP BY ALL ORDER BY ALL NULLS FIRST
"""


def high_revenue_high_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers in the High percentile band with above-average revenue."""
    layers = open_layers(spark, data_dir)
    return reports.high_revenue_high_risk_customers(
        layers.gold_customer_leakage_ranked, layers.customer_leakage
    )


HIGH_REVENUE_HIGH_RISK_CUSTOMERS_SQL = f"""
SELECT customer_id, total_revenue, total_leakage, leakage_percentile, risk_category
FROM {_RANKING_SUBQUERY}
QUALIFY risk_category = 'High'
    AND total_revenue * count(total_revenue) OVER () > sum(total_revenue) OVER ()
ORDER BY total_leakage DESC NULLS LAST, customer_id, country NULLS FIRST
"""


def leakage_percentile_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum within-country leakage percentile."""
    return reports.leakage_percentile_range(
        open_layers(spark, data_dir).leakage_standings
    )


LEAKAGE_PERCENTILE_RANGE_SQL = f"""
SELECT min(leakage_percentile) AS min_percentile, max(leakage_percentile) AS max_percentile
FROM {_RANKING_SUBQUERY}
"""
