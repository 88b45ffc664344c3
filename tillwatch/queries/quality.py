"""Data quality checks on the bronze tables, and the clean layer that enforces them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.quality import build_bronze_checks, profile_columns
from tillwatch.plans import checking
from tillwatch.queries import sql
from tillwatch.queries.inputs import open_store
from tillwatch.schemas import BRONZE_TABLES
from tillwatch.sources.tables import read_bronze


def _get_failed_rows(spark: SparkSession, data_dir: str, check: str) -> DataFrame:
    return build_bronze_checks()[check](read_bronze(spark, data_dir))


def duplicate_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order IDs that appear in more than one row."""
    return _get_failed_rows(spark, data_dir, "duplicate_order_ids")


DUPLICATE_ORDER_IDS_SQL = """
SELECT DISTINCT order_id, count(*) OVER (PARTITION BY order_id) AS orderid_cnt
FROM bronze_orders QUALIFY orderid_cnt >= 2
"""


def duplicate_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer IDs that appear in more than one row."""
    return _get_failed_rows(spark, data_dir, "duplicate_customer_ids")


DUPLICATE_CUSTOMER_IDS_SQL = """
SELECT DISTINCT customer_id, count(*) OVER (PARTITION BY customer_id) AS customerid_cnt
FROM bronze_customers QUALIFY customerid_cnt >= 2
"""


def duplicate_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product IDs that appear in more than one row."""
    return _get_failed_rows(spark, data_dir, "duplicate_product_ids")


DUPLICATE_PRODUCT_IDS_SQL = """
SELECT DISTINCT product_id, count(*) OVER (PARTITION BY product_id) AS productid_cnt
FROM bronze_products QUALIFY productid_cnt >= 2
"""


def orders_without_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose customer ID is null or missing from the master data."""
    return _get_failed_rows(spark, data_dir, "orders_without_customer")


ORDERS_WITHOUT_CUSTOMER_SQL = """
SELECT DISTINCT order_id, customer_id
FROM bronze_orders ANTI JOIN bronze_customers USING (customer_id)
"""


def items_without_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order IDs referenced by order lines but missing from the orders table."""
    return _get_failed_rows(spark, data_dir, "items_without_order")


ITEMS_WITHOUT_ORDER_SQL = """
SELECT order_id FROM bronze_order_items EXCEPT SELECT order_id FROM bronze_orders
"""


def items_without_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product IDs referenced by order lines but missing from the catalog."""
    return _get_failed_rows(spark, data_dir, "items_without_product")


ITEMS_WITHOUT_PRODUCT_SQL = """
SELECT product_id FROM bronze_order_items EXCEPT SELECT product_id FROM bronze_products
"""


def missing_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer IDs referenced by orders but missing from the master data."""
    return _get_failed_rows(spark, data_dir, "missing_customer_ids")


MISSING_CUSTOMER_IDS_SQL = """
SELECT customer_id FROM bronze_orders EXCEPT SELECT customer_id FROM bronze_customers
"""


def nonpositive_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines whose quantity, unit price or total is zero or negative."""
    return _get_failed_rows(spark, data_dir, "nonpositive_order_items")


NONPOSITIVE_ORDER_ITEMS_SQL = """
SELECT * FROM bronze_order_items WHERE least(unit_price_usd, quantity, line_total_usd) <= 0
"""


def nonpositive_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose subtotal or total is zero or negative."""
    return _get_failed_rows(spark, data_dir, "nonpositive_order_totals")


NONPOSITIVE_ORDER_TOTALS_SQL = """
SELECT * FROM bronze_orders WHERE least(subtotal_usd, total_usd) <= 0
"""


def out_of_range_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose discount is below 0 or above 100 percent."""
    return _get_failed_rows(spark, data_dir, "out_of_range_discounts")


OUT_OF_RANGE_DISCOUNTS_SQL = """
SELECT * FROM bronze_orders WHERE discount_pct NOT BETWEEN 0 AND 100
"""


def bronze_quality_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the ten bronze checks, store the failed rows and report pass/fail for each check."""
    return checking.run_checks(
        open_store(spark, store_dir), read_bronze(spark, data_dir)
    )


BRONZE_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS offenders, offenders = 0 AS passed FROM ({query})"
    for name, query in {
        "duplicate_order_ids": DUPLICATE_ORDER_IDS_SQL,
        "duplicate_customer_ids": DUPLICATE_CUSTOMER_IDS_SQL,
        "duplicate_product_ids": DUPLICATE_PRODUCT_IDS_SQL,
        "orders_without_customer": ORDERS_WITHOUT_CUSTOMER_SQL,
        "items_without_order": ITEMS_WITHOUT_ORDER_SQL,
        "items_without_product": ITEMS_WITHOUT_PRODUCT_SQL,
        "missing_customer_ids": MISSING_CUSTOMER_IDS_SQL,
        "nonpositive_order_items": NONPOSITIVE_ORDER_ITEMS_SQL,
        "nonpositive_order_totals": NONPOSITIVE_ORDER_TOTALS_SQL,
        "out_of_range_discounts": OUT_OF_RANGE_DISCOUNTS_SQL,
    }.items()
)


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank and distinct values per bronze column, as nulls pass the other checks."""
    bronze = read_bronze(spark, data_dir)
    profiles = (profile_columns(df, table.bronze_name) for table, df in bronze)
    return reduce(DataFrame.unionByName, profiles)


BRONZE_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{table.bronze_name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) FILTER ({column} IS NULL) AS null_count,
        count(*) FILTER (trim({column}::VARCHAR, ' ') = '') AS blank_count,
        count(DISTINCT {column}) AS distinct_count
    FROM {table.bronze_name}
    """ for table in BRONZE_TABLES for column in table.columns)


def build_clean_layer(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write clean copies of the four tables, quarantine rejected rows and count the outcomes."""
    return checking.build_clean_layer(
        open_store(spark, store_dir), read_bronze(spark, data_dir)
    )


def _key_violations_sql(table: str, key: str) -> str:
    return f"""(
    SELECT *, CASE
        WHEN count(DISTINCT whole_row) OVER same_key > 1 THEN 'conflicting_key'
        WHEN row_number() OVER same_key > 1 THEN 'repeat' END AS key_fault
    FROM {table} AS whole_row WINDOW same_key AS (PARTITION BY {key})
)"""


BUILD_CLEAN_LAYER_SQL = f"""
WITH customers AS (
    SELECT customer_id, coalesce(key_fault, 'kept') AS outcome
    FROM {_key_violations_sql("bronze_customers", "customer_id")}
), products AS (
    SELECT product_id, coalesce(key_fault, 'kept') AS outcome
    FROM {_key_violations_sql("bronze_products", "product_id")}
), judged_orders AS (
    SELECT order_id, total_usd, coalesce(key_fault, CASE
        WHEN (subtotal_usd > 0 AND total_usd > 0 AND discount_pct BETWEEN 0 AND 100) IS NOT TRUE
            THEN 'bad_value'
        WHEN customer_id IN (SELECT customer_id FROM customers WHERE outcome = 'kept') THEN 'kept'
        ELSE 'orphan' END) AS outcome
    FROM {_key_violations_sql("bronze_orders", "order_id")}
), items AS (
    SELECT line_total_usd, CASE
        WHEN (quantity > 0 AND unit_price_usd > 0 AND line_total_usd > 0) IS NOT TRUE
            THEN 'bad_value'
        WHEN order_id IN (SELECT order_id FROM judged_orders WHERE outcome = 'kept')
            AND product_id IN (SELECT product_id FROM products WHERE outcome = 'kept') THEN 'kept'
        ELSE 'orphan' END AS outcome
    FROM bronze_order_items
)
SELECT table_name, outcome, count(*) AS row_count, {sql.total("billed")} AS billed_usd
FROM (
    SELECT 'bronze_orders' AS table_name, outcome, total_usd AS billed FROM judged_orders
    UNION ALL SELECT 'bronze_order_items', outcome, line_total_usd FROM items
    UNION ALL SELECT 'bronze_products', outcome, NULL FROM products
    UNION ALL SELECT 'bronze_customers', outcome, NULL FROM customers
)
GROUP BY ALL
"""
