"""Queries on under-billing by customer that supplement the gold layer."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import customers, gold
from tillwatch.queries import sql
from tillwatch.queries.inputs import open_layers


def customer_leakage_worst_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers within each country, placing the largest leakage in the High band."""
    return gold.build_leakage_ranking(
        open_layers(spark, data_dir).customer_leakage, worst_is_high=True
    )


CUSTOMER_LEAKAGE_WORST_FIRST_SQL = (
    f"SELECT * FROM {sql.leakage_ranking('ASC NULLS FIRST')}"
)


def risk_tier_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate fixed-threshold tiers against percentile bands to show disagreements."""
    return customers.compute_tier_agreement(
        open_layers(spark, data_dir).gold_customer_risk_profile
    )


RISK_TIER_AGREEMENT_SQL = f"""
SELECT tiers.risk_category AS threshold_tier, bands.risk_category AS percentile_band,
    count(*) AS customer_count
FROM {sql.risk_profiles()} AS tiers JOIN {sql.leakage_ranking("DESC NULLS LAST")} AS bands
    ON tiers.customer_id = bands.customer_id AND tiers.country IS NOT DISTINCT FROM bands.country
GROUP BY ALL
"""


def customer_leakage_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all under-billed customers by descending leakage, with the cumulative share."""
    return customers.compute_leakage_concentration(
        open_layers(spark, data_dir).silver_orders
    )


CUSTOMER_LEAKAGE_CONCENTRATION_SQL = f"""
SELECT * EXCLUDE (whole), {sql.percent("cumulative_leakage", "whole")} AS cumulative_pct
FROM (
    SELECT *, row_number() OVER worst_first AS leakage_position,
        sum(total_leakage) OVER worst_first AS cumulative_leakage,
        sum(total_leakage) OVER () AS whole
    FROM (
        SELECT customer_id, {sql.summed(sql.LEAKAGE)} AS total_leakage FROM bronze_orders
        WHERE customer_id IS NOT NULL GROUP BY ALL HAVING total_leakage > 0
    )
    WINDOW worst_first AS (ORDER BY total_leakage DESC, customer_id)
)
"""


def customer_rolling_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's risk tier over a rolling 30-day window to show when it changed."""
    return customers.compute_rolling_risk(open_layers(spark, data_dir).silver_orders)


CUSTOMER_ROLLING_RISK_SQL = f"""
SELECT DISTINCT customer_id, order_date, orders_30d, {sql.round_to_cents("leakage")} AS leakage_30d,
    {sql.risk_tier("leakage", "orders_30d")} AS risk_category
FROM (
    SELECT customer_id, order_time::DATE AS order_date,
        count(*) OVER recent AS orders_30d, sum({sql.LEAKAGE}) OVER recent AS leakage
    FROM bronze_orders WHERE customer_id IS NOT NULL AND order_time IS NOT NULL
    WINDOW recent AS (
        PARTITION BY customer_id ORDER BY order_time::DATE
        RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW
    )
)
"""


def signup_cohort_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, discounts and leakage by signup month and account age."""
    layers = open_layers(spark, data_dir)
    return customers.summarize_signup_cohorts(
        layers.silver_orders, layers.silver_customers
    )


SIGNUP_COHORT_LEAKAGE_SQL = f"""
SELECT signup_month, date_diff('month', signup_month, order_time)::INTEGER AS months_since_signup,
    count(DISTINCT customer_id) AS buyers, count(*) AS total_orders,
    {sql.summed("total_usd")} AS total_revenue,
    {sql.summed(sql.DISCOUNT_VALUE)} AS total_discount_received,
    {sql.summed(sql.LEAKAGE)} AS total_leakage
FROM bronze_orders JOIN (
    SELECT customer_id, date_trunc('month', min(signup_date))::DATE AS signup_month
    FROM bronze_customers GROUP BY ALL
) USING (customer_id)
WHERE order_time IS NOT NULL AND signup_month IS NOT NULL
GROUP BY ALL
"""


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that likely belong to one person, with order and leakage totals per group."""
    layers = open_layers(spark, data_dir)
    return customers.find_linked_account_groups(
        layers.silver_customers, layers.silver_orders
    )


LINKED_ACCOUNT_GROUPS_SQL = f"""
WITH RECURSIVE accounts AS (
    SELECT * REPLACE (nullif(lower(trim(email, ' ')), '') AS email) FROM bronze_customers
), links AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM accounts AS a JOIN accounts AS b USING (email)
    UNION
    SELECT a.customer_id, b.customer_id
    FROM accounts AS a JOIN accounts AS b USING (name, age, country)
), reach AS (
    SELECT * FROM links WHERE one <> other
    UNION
    SELECT reach.one, links.other FROM reach JOIN links ON reach.other = links.one
), members AS (SELECT one AS customer_id, min(other) AS group_id FROM reach GROUP BY ALL)
SELECT * FROM members JOIN (
    SELECT group_id, count(DISTINCT customer_id) AS group_size, count(order_id) AS group_orders,
        {sql.total(sql.LEAKAGE)} AS group_leakage_usd
    FROM members LEFT JOIN bronze_orders USING (customer_id) GROUP BY ALL
) USING (group_id)
"""
