"""Streaming jobs that process all available input and then stop.

A later run on the same store resumes where the previous one left off.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans.bursts import DISCOUNT_BURSTS
from tillwatch.plans.loading import ITEM_FILE_LOG
from tillwatch.plans.summaries import DAILY_ABUSE
from tillwatch.queries import sql
from tillwatch.queries.inputs import open_store
from tillwatch.queries.layers import GOLD_PRODUCT_REVENUE_LEAKAGE_SQL
from tillwatch.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tillwatch.sources.delivery import stream_lines
from tillwatch.sources.tables import read_table, stream_table
from tillwatch.streaming import order_items, orders


def stream_order_items_csv(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest order item files as they arrive, audit their prices and log each file."""
    store = open_store(spark, store_dir)
    order_items.ingest_item_files(
        stream_lines(spark, data_dir, ORDER_ITEMS), store
    ).catch_up()
    return store.read(ITEM_FILE_LOG)


STREAM_ORDER_ITEMS_CSV_SQL = f"""
SELECT file_name, count(*) FILTER (is_valid) AS loaded_rows,
    count(*) FILTER (NOT is_valid) AS rejected_rows,
    count(*) FILTER (is_valid AND {sql.IS_MISPRICED}) AS price_mismatches,
    {sql.total("if(is_valid, line_total_usd, NULL)")} AS billed_usd
FROM {sql.csv_records(ORDER_ITEMS)} GROUP BY ALL
"""


def stream_discount_alerts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Emit one alert per incoming order with an invalid discount or a lower total than expected."""
    store = open_store(spark, store_dir)
    orders.emit_discount_alerts(stream_table(spark, data_dir, ORDERS), store).catch_up()
    return store.read(orders.DISCOUNT_ALERTS)


STREAM_DISCOUNT_ALERTS_SQL = f"""
SELECT DISTINCT order_id, customer_id, {sql.DISCOUNT_STATUS} AS discount_status,
    {sql.LEAKAGE}::DECIMAL(21,6) AS discount_diff_usd
FROM bronze_orders WHERE {sql.IS_FLAGGED}
"""


def stream_product_leakage(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update expected versus realized revenue per product as order items arrive."""
    store = open_store(spark, store_dir)
    items = stream_table(spark, data_dir, ORDER_ITEMS)
    order_items.maintain_product_leakage(
        items, read_table(spark, data_dir, PRODUCTS), store
    ).catch_up()
    return store.read(order_items.LIVE_PRODUCT_LEAKAGE)


STREAM_PRODUCT_LEAKAGE_SQL = GOLD_PRODUCT_REVENUE_LEAKAGE_SQL


def stream_daily_discount_abuse(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update daily discount metrics per channel, deduplicating redelivered orders."""
    store = open_store(spark, store_dir)
    orders.maintain_daily_abuse(stream_table(spark, data_dir, ORDERS), store).catch_up()
    return store.read(DAILY_ABUSE)


STREAM_DAILY_DISCOUNT_ABUSE_SQL = f"""
SELECT order_time::DATE AS order_date, source, {sql.ABUSE_METRICS}
FROM (SELECT DISTINCT * FROM bronze_orders WHERE order_time IS NOT NULL) GROUP BY ALL
"""


def stream_customer_risk(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update each customer's fixed-threshold risk tier as orders arrive."""
    store = open_store(spark, store_dir)
    order_stream = stream_table(spark, data_dir, ORDERS)
    orders.maintain_customer_risk(
        order_stream, read_table(spark, data_dir, CUSTOMERS), store
    ).catch_up()
    return store.read(orders.LIVE_CUSTOMER_RISK).select(
        "customer_id",
        "country",
        "total_orders",
        "total_revenue",
        "total_dis_leakage",
        "risk_category",
    )


STREAM_CUSTOMER_RISK_SQL = f"""
SELECT customer_id, country, total_orders, total_revenue, total_dis_leakage, risk_category
FROM {sql.risk_profiles()}
"""


def stream_unmatched_orders(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Track the order IDs seen so far in only one of the orders and order items streams."""
    store = open_store(spark, store_dir)
    streams = (stream_table(spark, data_dir, table) for table in (ORDERS, ORDER_ITEMS))
    order_items.maintain_unmatched_orders(*streams, store).catch_up()
    return store.read(order_items.UNMATCHED_ORDERS)


STREAM_UNMATCHED_ORDERS_SQL = """
SELECT order_id, 'order' AS missing_side, count(*) AS row_count, sum(line_total_usd) AS billed_usd
FROM bronze_order_items ANTI JOIN bronze_orders USING (order_id) GROUP BY ALL
UNION ALL
SELECT order_id, 'lines', count(*), sum(total_usd)
FROM bronze_orders ANTI JOIN bronze_order_items USING (order_id) GROUP BY ALL
"""


def stream_discount_bursts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Track bursts: sessions in which a customer placed three or more discounted orders."""
    store = open_store(spark, store_dir)
    orders.maintain_discount_bursts(
        stream_table(spark, data_dir, ORDERS), store
    ).catch_up()
    return store.read(DISCOUNT_BURSTS)


STREAM_DISCOUNT_BURSTS_SQL = """
WITH marked AS (
    SELECT *, order_time > lag(order_time) OVER (PARTITION BY customer_id ORDER BY order_time)
        + INTERVAL 30 MINUTES AS after_pause
    FROM bronze_orders
    WHERE customer_id IS NOT NULL AND order_time IS NOT NULL AND discount_pct > 0
), numbered AS (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY order_time) AS burst
    FROM marked
)
SELECT customer_id, min(order_time) AS first_order_time, max(order_time) AS last_order_time,
    count(DISTINCT order_id) AS total_orders, max(discount_pct) AS max_discount_pct
FROM numbered GROUP BY customer_id, burst HAVING total_orders >= 3
"""
