"""Jobs that ingest a CSV delivery. ``data_dir`` contains its text files or line archives."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans import loading
from tillwatch.plans.audit import run_audit
from tillwatch.queries import sql
from tillwatch.queries.inputs import open_store
from tillwatch.schemas import (
    BRONZE_TABLES,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Table,
)
from tillwatch.sources.delivery import read_lines
from tillwatch.sources.tables import read_table


def _load_table(
    spark: SparkSession, data_dir: str, store_dir: str | None, table: Table
) -> DataFrame:
    store = open_store(spark, store_dir)
    with store.commit() as txn:
        loading.load_table(txn, read_lines(spark, data_dir, table), table)
    return store.read(table.bronze_name)


def load_customers_csv(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the customer files into a typed table, quarantining invalid records."""
    return _load_table(spark, data_dir, store_dir, CUSTOMERS)


LOAD_CUSTOMERS_CSV_SQL = f"SELECT * FROM {sql.valid_rows(CUSTOMERS)}"


def load_order_items_csv(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the order item files into a typed table, quarantining invalid records."""
    return _load_table(spark, data_dir, store_dir, ORDER_ITEMS)


LOAD_ORDER_ITEMS_CSV_SQL = f"SELECT * FROM {sql.valid_rows(ORDER_ITEMS)}"


def load_orders_csv(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the order files into a typed table, quarantining invalid records."""
    return _load_table(spark, data_dir, store_dir, ORDERS)


LOAD_ORDERS_CSV_SQL = f"SELECT * FROM {sql.valid_rows(ORDERS)}"


def load_products_csv(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the product files into a typed table, quarantining invalid records."""
    return _load_table(spark, data_dir, store_dir, PRODUCTS)


LOAD_PRODUCTS_CSV_SQL = f"SELECT * FROM {sql.valid_rows(PRODUCTS)}"


def enforce_table_schema(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Store and count type, length and key violations. If ``strict``, fail on any violation."""
    deliveries = {table: read_lines(spark, data_dir, table) for table in BRONZE_TABLES}
    return loading.enforce_schema(open_store(spark, store_dir), deliveries, strict)


def _violations_sql(table: Table) -> str:
    rules = [
        (
            field.name,
            "too_long" if field.max_length else "bad_value",
            f"{field.name}_text IS NOT NULL AND {field.name} IS NULL",
        )
        for field in table.fields
    ]
    if key := table.key:
        key_count = f"count({key}) OVER (PARTITION BY well_formed, {key})"
        rules += [
            (key, "null_key", f"{key}_text IS NULL"),
            (key, "duplicate_key", f"{key_count} > 1"),
        ]
    violation_exprs = ", ".join(
        f"if({condition}, ['{column}', '{rule}'], NULL)"
        for column, rule, condition in rules
    )
    return f"""
    SELECT '{table.name}' AS table_name, fault[1] AS column_name, fault[2] AS rule,
        count(*) AS violations
    FROM (
        SELECT unnest(if(well_formed, [{violation_exprs}], [[NULL, 'malformed']])) AS fault
        FROM {sql.csv_records(table)}
    )
    WHERE fault IS NOT NULL GROUP BY ALL
    """


ENFORCE_TABLE_SCHEMA_SQL = " UNION ALL ".join(map(_violations_sql, BRONZE_TABLES))


def append_orders_delivery(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append delivered orders with new IDs to the stored orders, and log each file."""
    store = open_store(spark, store_dir)
    store.seed(ORDERS.bronze_name, read_table(spark, data_dir, ORDERS), ORDERS.key)
    loaded_files = loading.get_logged_files(store, loading.ORDER_LOAD_LOG)
    return loading.append_orders(
        store, read_lines(spark, data_dir, ORDERS, loaded_files)
    )


APPEND_ORDERS_DELIVERY_SQL = f"""
WITH judged AS (
    SELECT file_name, total_usd, CASE
        WHEN NOT is_valid THEN 'rejected'
        WHEN order_id IN (SELECT order_id FROM bronze_orders) THEN 'already_stored'
        WHEN row_number() OVER (PARTITION BY is_valid, order_id ORDER BY file_name, line_no) > 1
            THEN 'repeated'
        ELSE 'appended' END AS outcome
    FROM {sql.csv_records(ORDERS)}
)
SELECT file_name,
    count(*) FILTER (outcome = 'rejected') AS rejected,
    count(*) FILTER (outcome = 'already_stored') AS already_stored,
    count(*) FILTER (outcome = 'repeated') AS repeated,
    count(*) FILTER (outcome = 'appended') AS appended,
    {sql.total("if(outcome = 'appended', total_usd, NULL)")} AS appended_usd
FROM (SELECT DISTINCT file_name FROM orders_csv) LEFT JOIN judged USING (file_name)
GROUP BY ALL
"""


def upsert_product_catalog(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered products into the stored catalog and audit its margins."""
    store = open_store(spark, store_dir)
    store.seed(PRODUCTS.bronze_name, read_table(spark, data_dir, PRODUCTS))
    return loading.upsert_catalog(store, read_lines(spark, data_dir, PRODUCTS))


UPSERT_PRODUCT_CATALOG_SQL = f"""
WITH winners AS (
    SELECT {", ".join(PRODUCTS.columns)} FROM {sql.csv_records(PRODUCTS)} WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT *, {sql.MARGIN_STATUS} AS margin_status, 'stored' AS row_origin
FROM bronze_products ANTI JOIN winners USING (product_id)
UNION ALL
SELECT *, {sql.MARGIN_STATUS},
    if(product_id IN (SELECT product_id FROM bronze_products), 'replaced', 'inserted')
FROM winners
"""


def billing_audit_from_csv(
    spark: SparkSession,
    data_dir: str,
    database: str = "tillwatch_delivery",
    analysis_date: date | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Load, validate, publish and report on a full delivery, and return its summary metrics."""
    return run_audit(open_store(spark, store_dir), data_dir, database, analysis_date)


BILLING_AUDIT_FROM_CSV_SQL = f"""
WITH {", ".join(f"loaded_{table.name} AS {sql.valid_rows(table)}" for table in BRONZE_TABLES)},
records AS (
    {" UNION ALL ".join(f"SELECT is_valid FROM {sql.csv_records(t)}" for t in BRONZE_TABLES)}
), sales AS (SELECT * FROM loaded_order_items JOIN loaded_products USING (product_id))
SELECT
    (SELECT count(*) FROM records WHERE is_valid) AS loaded_rows,
    (SELECT count(*) FROM records WHERE NOT is_valid) AS rejected_rows,
    {sql.summed(sql.LINE_VALUE)} AS total_expected_revenue,
    {sql.summed("line_total_usd")} AS total_realized_revenue,
    total_expected_revenue - total_realized_revenue AS revenue_diff,
    (SELECT {sql.summed(sql.LEAKAGE)} FROM loaded_orders) AS discount_leakage_usd,
    (SELECT count(*) FROM {sql.risk_profiles("loaded_orders", "loaded_customers")}
        WHERE risk_category = 'High') AS high_risk_customers,
    (SELECT {sql.summed("line_total_usd")} FROM sales) AS gold_revenue,
    (SELECT {sql.summed(sql.LINE_COST)} FROM sales) AS total_cost
FROM loaded_order_items
"""
