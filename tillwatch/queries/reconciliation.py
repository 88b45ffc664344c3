"""Queries for cross-table reconciliation and duplicate billing detection."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import duplicates, reconciliation
from tillwatch.queries import sql
from tillwatch.queries.inputs import open_layers
from tillwatch.sources.tables import read_bronze


def order_subtotal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that have no lines or whose subtotal does not match the sum of their lines."""
    bronze = read_bronze(spark, data_dir)
    return reconciliation.find_subtotal_mismatches(bronze.orders, bronze.order_items)


ORDER_SUBTOTAL_RECONCILIATION_SQL = """
SELECT order_id, subtotal_usd, coalesce(lines, 0) AS line_count, lines_total_usd,
    lines_total_usd - subtotal_usd AS subtotal_diff_usd,
    CASE WHEN line_count = 0 THEN 'no_lines'
        WHEN subtotal_diff_usd IS NULL THEN 'not_comparable'
        WHEN subtotal_diff_usd > 0.01 THEN 'under_billed'
        WHEN subtotal_diff_usd < -0.01 THEN 'over_billed' END AS status
FROM bronze_orders LEFT JOIN (
    SELECT order_id, count(*) AS lines, sum(line_total_usd) AS lines_total_usd
    FROM bronze_order_items GROUP BY ALL
) USING (order_id)
WHERE status IS NOT NULL
"""


def reconciliation_gap_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the gap between gold and silver revenue to missing and duplicate catalog IDs."""
    bronze = read_bronze(spark, data_dir)
    return reconciliation.compute_revenue_gap_by_product(
        bronze.order_items, bronze.products
    )


RECONCILIATION_GAP_BREAKDOWN_SQL = f"""
SELECT product_id, coalesce(listed, 0) AS catalog_rows, count(*) AS line_count,
    {sql.total("line_total_usd")} AS silver_revenue,
    {sql.total("(coalesce(listed, 0) - 1) * line_total_usd")} AS gap_usd
FROM bronze_order_items
LEFT JOIN (SELECT product_id, count(*) AS listed FROM bronze_products GROUP BY ALL)
    USING (product_id)
WHERE listed IS DISTINCT FROM 1
GROUP BY ALL
"""


def list_to_billed_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly revenue waterfall from list value to billed amount."""
    layers = open_layers(spark, data_dir)
    return reconciliation.build_revenue_waterfall(
        layers.silver_orders, layers.bronze.order_items, layers.bronze.products
    )


LIST_TO_BILLED_WATERFALL_SQL = f"""
WITH lines AS (
    SELECT * FROM bronze_order_items
    LEFT JOIN (SELECT order_id, min(order_time) AS order_time FROM bronze_orders GROUP BY ALL)
        USING (order_id)
    LEFT JOIN (SELECT product_id, max(price_usd) AS price_usd FROM bronze_products GROUP BY ALL)
        USING (product_id)
)
SELECT {sql.ORDER_MONTH} AS order_month,
    {sql.total("coalesce(price_usd, unit_price_usd)::DECIMAL(21,2) * quantity")} AS list_value_usd,
    {sql.total(sql.LINE_VALUE)} AS priced_usd,
    {sql.total("line_total_usd")} AS lines_billed_usd,
    {sql.total("subtotal_usd")} AS subtotals_usd,
    {sql.total(f"subtotal_usd - {sql.DISCOUNT_VALUE}")} AS discounted_usd,
    {sql.total("total_usd")} AS billed_usd
FROM (SELECT * FROM lines UNION ALL BY NAME SELECT * FROM bronze_orders)
GROUP BY ALL
"""


def order_customer_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders placed before the customer's signup date or outside the customer's countries."""
    bronze = read_bronze(spark, data_dir)
    return reconciliation.find_customer_inconsistencies(bronze.orders, bronze.customers)


ORDER_CUSTOMER_CONSISTENCY_SQL = """
WITH checked AS (
    SELECT * FROM bronze_orders JOIN (
        SELECT customer_id, min(signup_date) AS signup_date,
            list(lower(trim(country, ' '))) FILTER (country IS NOT NULL) AS homes
        FROM bronze_customers GROUP BY ALL
    ) USING (customer_id)
)
SELECT order_id, customer_id, 'country_differs' AS issue FROM checked
WHERE NOT list_contains(homes, lower(trim(country, ' ')))
UNION
SELECT order_id, customer_id, 'before_signup' FROM checked WHERE order_time::DATE < signup_date
"""


def repeated_line_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with duplicate lines and sum the revenue billed on the duplicates."""
    return duplicates.find_duplicate_lines(read_bronze(spark, data_dir).order_items)


REPEATED_LINE_EXPOSURE_SQL = f"""
SELECT order_id, count(*) AS line_count, count(*) FILTER (is_extra) AS extra_lines,
    {sql.total("if(is_extra, line_total_usd, NULL)")} AS extra_billed_usd
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, product_id, unit_price_usd, quantity, line_total_usd
    ) > 1 AS is_extra
    FROM bronze_order_items WHERE order_id IS NOT NULL
)
GROUP BY ALL HAVING extra_lines > 0
"""


def double_charged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeat charges: same customer and amount, different order ID, within ten minutes."""
    return duplicates.find_double_charges(read_bronze(spark, data_dir).orders)


DOUBLE_CHARGED_ORDERS_SQL = """
SELECT *, lag(order_id) OVER alike AS previous_order_id,
    lag(order_time) OVER alike AS previous_order_time
FROM (
    SELECT DISTINCT order_id, customer_id, order_time, total_usd FROM bronze_orders
    WHERE customer_id IS NOT NULL AND order_time IS NOT NULL AND total_usd > 0
)
WINDOW alike AS (PARTITION BY customer_id, total_usd ORDER BY order_time, order_id)
QUALIFY previous_order_id <> order_id AND order_time <= previous_order_time + INTERVAL 600 SECONDS
"""
