"""Queries on discounts and under-billing by acquisition channel."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import channels
from tillwatch.queries import sql
from tillwatch.queries.inputs import open_layers


def discount_abuse_merged_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute discount abuse by channel, ignoring case and accents in channel names."""
    return channels.compute_abuse_by_normalized_source(
        open_layers(spark, data_dir).silver_orders
    )


DISCOUNT_ABUSE_MERGED_SPELLINGS_SQL = f"""
SELECT min(spelling) AS source, {sql.ABUSE_METRICS}
FROM (SELECT * RENAME (source AS spelling) FROM bronze_orders)
GROUP BY lower(strip_accents(spelling))
"""


def discount_leakage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a discount abuse cube over channel, country, device and payment method."""
    return channels.build_abuse_cube(open_layers(spark, data_dir).silver_orders)


DISCOUNT_LEAKAGE_CUBE_SQL = f"""
SELECT grouping(source, country, device, payment_method)::INTEGER AS rolled_up,
    source, country, device, payment_method, {sql.ABUSE_METRICS}
FROM bronze_orders
GROUP BY CUBE (source, country, device, payment_method) HAVING total_orders > 0
"""


def monthly_leakage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly under- and over-billing per channel.

    Includes the month-over-month change and running total of net leakage.
    """
    return channels.compute_monthly_trend(open_layers(spark, data_dir).silver_orders)


MONTHLY_LEAKAGE_TREND_SQL = f"""
WITH monthly AS (
    SELECT source, {sql.ORDER_MONTH} AS order_month, count(*) AS total_orders,
        {sql.total(f"greatest({sql.LEAKAGE}, 0)")} AS under_billed_usd,
        {sql.total(f"greatest(-{sql.LEAKAGE}, 0)")} AS over_billed_usd,
        {sql.total(sql.LEAKAGE)} AS net_leakage_usd
    FROM bronze_orders WHERE order_time IS NOT NULL GROUP BY ALL
)
SELECT this.*, this.net_leakage_usd - previous.net_leakage_usd AS change_usd,
    sum(this.net_leakage_usd) OVER (PARTITION BY this.source ORDER BY this.order_month)
        AS running_leakage_usd
FROM monthly AS this LEFT JOIN monthly AS previous
    ON this.source IS NOT DISTINCT FROM previous.source
    AND this.order_month = previous.order_month + INTERVAL 1 MONTH
"""


def daily_leakage_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a channel's under-billing exceeded five times its trailing 28-day mean."""
    orders = open_layers(spark, data_dir).silver_orders
    return channels.detect_daily_spikes(channels.compute_daily_under_billing(orders))


DAILY_LEAKAGE_SPIKES_SQL = f"""
WITH daily AS (
    SELECT source, order_time::DATE AS order_date, count(*) AS total_orders,
        sum(if({sql.LEAKAGE} > 0.01, {sql.LEAKAGE}, 0)) AS shortfall
    FROM bronze_orders WHERE order_time IS NOT NULL GROUP BY ALL
)
SELECT this.source, this.order_date, this.total_orders,
    {sql.round_to_cents("this.shortfall")} AS under_billed_usd,
    {sql.divide_rounded("sum(earlier.shortfall)", "28")} AS baseline_usd
FROM daily AS this JOIN daily AS earlier
    ON this.source IS NOT DISTINCT FROM earlier.source
    AND this.order_date - earlier.order_date BETWEEN 1 AND 28
WHERE this.shortfall > 100
GROUP BY this.source, this.order_date, this.total_orders, this.shortfall
HAVING 28 * this.shortfall > 5 * sum(earlier.shortfall)
"""
