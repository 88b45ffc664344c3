"""Queries for root-cause analysis of billing errors and for revenue that cannot be audited."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import causes
from tillwatch.queries import sql
from tillwatch.queries.inputs import open_layers
from tillwatch.sources.tables import read_bronze

_MISMATCH_AGGREGATES = f"""
    count(*) AS row_count, {sql.total("greatest(due - billed, 0)")} AS under_billed_usd,
    {sql.total("greatest(billed - due, 0)")} AS over_billed_usd
"""


def _is_multiple_sql(amount: str, unit: str) -> str:
    remainder = f"abs(({amount}) % nullif({unit}, 0))"
    return f"least({remainder}, abs({unit}) - {remainder}) <= 0.01"


_COMMON_ERROR_CASES = f"""
    WHEN abs(due - billed) < 0.03 THEN 'rounding'
    WHEN billed > due AND {_is_multiple_sql("billed", "due * 0.01")} THEN 'whole_percent_added'
    WHEN billed < due AND {_is_multiple_sql("billed", "due * 0.05")} THEN 'further_discount'
"""


def order_error_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize incorrect order totals by channel and likely cause, such as a double discount."""
    return causes.classify_order_errors(open_layers(spark, data_dir).silver_orders)


ORDER_ERROR_CAUSES_SQL = f"""
SELECT source, CASE
    WHEN abs(billed) <= 0.01 THEN 'not_billed'
    WHEN abs(billed + due) <= 0.01 THEN 'sign_reversed'
    WHEN abs(billed - subtotal_usd) <= 0.01 THEN 'discount_ignored'
    WHEN abs(billed - due + due * discount_pct * 0.01) <= 0.01 THEN 'discount_applied_twice'
    {_COMMON_ERROR_CASES}
    WHEN {_is_multiple_sql("due - billed", "1")} THEN 'whole_dollars_off'
    ELSE 'unexplained' END AS cause, {_MISMATCH_AGGREGATES}
FROM (
    SELECT *, (subtotal_usd - {sql.DISCOUNT_VALUE})::DECIMAL(20,6) AS due, total_usd AS billed
    FROM bronze_orders
)
WHERE abs(due - billed) > 0.01 GROUP BY ALL
"""


def line_error_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize incorrect line totals by likely cause, such as an ignored quantity."""
    return causes.classify_line_errors(open_layers(spark, data_dir).silver_order_items)


LINE_ERROR_CAUSES_SQL = f"""
SELECT CASE
    WHEN abs(billed) <= 0.01 THEN 'not_billed'
    WHEN abs(billed + due) <= 0.01 THEN 'sign_reversed'
    WHEN abs(billed - unit_price_usd) <= 0.01 THEN 'quantity_ignored'
    WHEN {_is_multiple_sql("billed", "unit_price_usd")} THEN 'other_quantity'
    {_COMMON_ERROR_CASES}
    ELSE 'unexplained' END AS cause, {_MISMATCH_AGGREGATES}
FROM (SELECT *, {sql.LINE_VALUE} AS due, line_total_usd AS billed FROM bronze_order_items)
WHERE abs(due - billed) > 0.01 GROUP BY ALL
"""


def unaudited_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders and line items that cannot be audited because a required value is null."""
    bronze = read_bronze(spark, data_dir)
    return causes.summarize_unaudited_revenue(bronze.orders, bronze.order_items)


UNAUDITED_REVENUE_SQL = f"""
SELECT 'bronze_orders' AS table_name,
    concat_ws(',', if(discount_pct IS NULL, 'discount_pct', NULL),
        if(subtotal_usd IS NULL, 'subtotal_usd', NULL),
        if(total_usd IS NULL, 'total_usd', NULL)) AS missing_columns,
    count(*) AS row_count, {sql.total("total_usd")} AS billed_usd
FROM bronze_orders WHERE {sql.LEAKAGE} IS NULL GROUP BY ALL
UNION ALL
SELECT 'bronze_order_items',
    concat_ws(',', if(unit_price_usd IS NULL, 'unit_price_usd', NULL),
        if(quantity IS NULL, 'quantity', NULL), if(line_total_usd IS NULL, 'line_total_usd', NULL)),
    count(*), {sql.total("line_total_usd")}
FROM bronze_order_items WHERE {sql.IS_MISPRICED} IS NULL GROUP BY ALL
"""
