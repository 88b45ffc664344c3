"""Billing period queries: delivery drift, period close, audit follow-up and revenue recovery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from tillwatch.operators import drift, recovery
from tillwatch.plans.closing import close_period
from tillwatch.plans.follow_up import compare_findings
from tillwatch.plans.loading import load_delivery
from tillwatch.plans.publishing import TABLE_NAMES, Database
from tillwatch.queries import sql
from tillwatch.queries.inputs import open_store
from tillwatch.schemas import (
    BRONZE_TABLES,
    CUSTOMERS,
    ORDER_CHANGES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Field,
    Table,
)
from tillwatch.session import run_concurrently
from tillwatch.sources.delivery import read_lines
from tillwatch.sources.records import is_valid, parse_records
from tillwatch.sources.tables import Bronze, read_bronze, read_table

_DELIVERED_CTES = ", ".join(
    f"delivered_{t.name} AS {sql.valid_rows(t)}" for t in BRONZE_TABLES
)


def delivery_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column drift between a delivery's valid records and the stored tables."""

    def read_records(table: Table) -> DataFrame:
        return parse_records(read_lines(spark, data_dir, table), table)

    return drift.compute_column_drift(
        read_bronze(spark, data_dir), Bronze(read_records), accepted=is_valid()
    )


def _column_drift_sql(table: Table, field: Field) -> str:
    is_numeric = isinstance(field.data_type, NumericType)
    distance_expr = "max(abs(so_far))" if is_numeric else "sum(abs(gap)) / 2"
    return f"""(
    WITH sides AS (
        SELECT {field.name} AS x, 1 AS old, 0 AS new FROM {table.bronze_name}
        UNION ALL SELECT {field.name}, 0, 1 FROM delivered_{table.name}
    ), gaps AS (
        SELECT x, sum(old) AS olds, sum(new) AS news,
            olds * sum(news) OVER () - news * sum(olds) OVER () AS gap
        FROM sides WHERE x IS NOT NULL GROUP BY x
    )
    SELECT '{table.name}' AS table_name, '{field.name}' AS column_name,
        coalesce(sum(olds), 0)::BIGINT AS stored_values,
        coalesce(sum(news), 0)::BIGINT AS delivered_values,
        (SELECT count(*) FROM sides WHERE x IS NULL AND old = 1) AS stored_nulls,
        (SELECT count(*) FROM sides WHERE x IS NULL AND new = 1) AS delivered_nulls,
        count(*) FILTER (olds = 0) AS unseen_values,
        {distance_expr} / nullif(sum(olds) * sum(news), 0) AS distance
    FROM (SELECT *, sum(gap) OVER (ORDER BY x) AS so_far FROM gaps)
)"""


DELIVERY_DRIFT_REPORT_SQL = f"WITH {_DELIVERED_CTES} " + " UNION ALL ".join(
    _column_drift_sql(table, field)
    for table in BRONZE_TABLES
    for field in drift.get_drift_fields(table)
)


def close_billing_period(
    spark: SparkSession,
    data_dir: str,
    database: str = "tillwatch_books",
    store_dir: str | None = None,
    period: str = "current",
) -> DataFrame:
    """Merge a delivery and all corrections into a database and report metrics after each stage."""
    db = Database(open_store(spark, store_dir), database)
    db.publish_missing(read_bronze(spark, data_dir), bucketed=[ORDERS])
    return close_period(
        db, data_dir, read_table(spark, data_dir, ORDER_CHANGES), period
    )


def _deduplicate_by_key_sql(table: Table, direction: str) -> str:
    return f"""(
    SELECT {", ".join(table.columns)} FROM {sql.csv_records(table)} WHERE is_valid
    QUALIFY row_number() OVER (
        PARTITION BY {table.key} ORDER BY file_name {direction}, line_no {direction}
    ) = 1
)"""


def _stage_metrics_sql(stage: str, orders: str, others: str) -> str:
    return f"""
SELECT '{stage}' AS stage, count(*) AS total_orders,
    {sql.summed(sql.LEAKAGE)} AS discount_leakage_usd,
    (SELECT {sql.summed("line_total_usd")} FROM {others}_order_items) AS total_realized_revenue,
    (SELECT {sql.summed(sql.LINE_COST)}
        FROM {others}_order_items JOIN {others}_products USING (product_id)) AS total_cost,
    (SELECT count(*) FROM {sql.risk_profiles(orders, f"{others}_customers")}
        WHERE risk_category = 'High') AS high_risk_customers
FROM {orders}
"""


CLOSE_BILLING_PERIOD_SQL = f"""
WITH last_products AS {_deduplicate_by_key_sql(PRODUCTS, "DESC")},
last_customers AS {_deduplicate_by_key_sql(CUSTOMERS, "DESC")},
all_products AS (
    FROM last_products UNION ALL FROM bronze_products ANTI JOIN last_products USING (product_id)
), all_customers AS (
    FROM last_customers UNION ALL FROM bronze_customers ANTI JOIN last_customers USING (customer_id)
), all_order_items AS (FROM bronze_order_items UNION ALL FROM {sql.valid_rows(ORDER_ITEMS)}),
all_orders AS (
    FROM bronze_orders UNION ALL
    FROM {_deduplicate_by_key_sql(ORDERS, "ASC")} ANTI JOIN bronze_orders USING (order_id)
), corrected_orders AS {sql.CORRECTED_ORDERS.replace("bronze_orders", "all_orders")}
{_stage_metrics_sql("stored", "bronze_orders", "bronze")}
UNION ALL {_stage_metrics_sql("delivered", "all_orders", "all")}
UNION ALL {_stage_metrics_sql("corrected", "corrected_orders", "all")}
"""


def audit_findings_follow_up(
    spark: SparkSession,
    data_dir: str,
    earlier: str = "tillwatch_earlier",
    later: str = "tillwatch_later",
    store_dir: str | None = None,
) -> DataFrame:
    """Compare stored and delivered data to classify findings as new, recurring or resolved.

    Each of the two databases uses a store named after it and is published only if missing.
    """
    stored_db, delivered_db = (
        Database(open_store(spark, store_dir and f"{store_dir}/{name}"), name)
        for name in (earlier, later)
    )

    def publish_delivery() -> None:
        if not all(table in delivered_db.store for table in TABLE_NAMES):
            load_delivery(delivered_db.store, data_dir)
        delivered_db.restore()

    bronze = read_bronze(spark, data_dir)
    run_concurrently(
        spark, [lambda: stored_db.publish_missing(bronze), publish_delivery]
    )
    return compare_findings(spark, earlier, later)


def _findings_sql(prefix: str) -> str:
    return f"""(
    SELECT 'discount_abuse' AS finding, source, discount_abuse_flag = 'Yes' AS found
    FROM (SELECT source, {sql.ABUSE_METRICS} FROM {prefix}_orders GROUP BY ALL)
    UNION ALL BY NAME
    SELECT 'high_risk' AS finding, customer_id, country, risk_category = 'High' AS found
    FROM {sql.risk_profiles(f"{prefix}_orders", f"{prefix}_customers")}
    UNION ALL BY NAME
    SELECT 'loss_making' AS finding, product_id, name, category,
        sum(line_total_usd) < sum({sql.LINE_COST}) AS found
    FROM {prefix}_order_items JOIN {prefix}_products USING (product_id) GROUP BY ALL
)"""


_FINDING_KEY = (
    "finding",
    "source",
    "customer_id",
    "country",
    "product_id",
    "name",
    "category",
)

AUDIT_FINDINGS_FOLLOW_UP_SQL = f"""
WITH {_DELIVERED_CTES}
SELECT {", ".join(f"coalesce(old.{column}, new.{column}) AS {column}" for column in _FINDING_KEY)},
    CASE WHEN old.found AND new.found THEN 'recurring' WHEN new.found THEN 'new'
        WHEN new.finding IS NOT NULL THEN 'resolved' ELSE 'inactive' END AS status
FROM {_findings_sql("bronze")} AS old FULL JOIN {_findings_sql("delivered")} AS new
    ON {" AND ".join(f"old.{column} IS NOT DISTINCT FROM new.{column}" for column in _FINDING_KEY)}
WHERE old.found OR new.found
"""


def rebilling_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount to rebill or refund per order, net of all errors and corrections."""
    bronze = read_bronze(spark, data_dir)
    changes = read_table(spark, data_dir, ORDER_CHANGES)
    return recovery.build_rebilling_worklist(bronze.orders, bronze.order_items, changes)


REBILLING_WORKLIST_SQL = f"""
WITH standing AS (
    SELECT * FROM {sql.CORRECTED_ORDERS}
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY total_usd DESC NULLS LAST, subtotal_usd DESC NULLS LAST,
            discount_pct DESC NULLS LAST, customer_id DESC NULLS LAST
    ) = 1
), lines AS (
    SELECT order_id, if(count({sql.LINE_VALUE}) = count(*), sum({sql.LINE_VALUE}), NULL) AS due,
        if(count(line_total_usd) = count(*), sum(line_total_usd), NULL) AS billed,
        count(DISTINCT (product_id, unit_price_usd, quantity, line_total_usd)) < count(*) AS repeats
    FROM bronze_order_items GROUP BY ALL
)
SELECT order_id, customer_id, due - billed AS line_error_usd,
    billed - subtotal_usd AS subtotal_error_usd, {sql.LEAKAGE}::DECIMAL(21,6) AS discount_error_usd,
    {sql.round_to_cents("due * (100 - discount_pct) * 0.01 - total_usd")} AS rebill_usd,
    CASE WHEN rebill_usd IS NULL OR discount_pct NOT BETWEEN 0 AND 80
            OR subtotal_error_usd > 0.01 AND repeats THEN 'review'
        WHEN rebill_usd > 0.01 THEN 'rebill' WHEN rebill_usd < -0.01 THEN 'refund'
        ELSE 'none' END AS action
FROM standing LEFT JOIN lines USING (order_id)
"""


def leakage_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly ledger of new, cleared and outstanding under-billing."""
    orders, changes = (
        read_table(spark, data_dir, table) for table in (ORDERS, ORDER_CHANGES)
    )
    return recovery.build_leakage_ledger(orders, changes)


_SHORTFALL = f"if({sql.LEAKAGE} > 0.01, {sql.LEAKAGE}, 0)"

LEAKAGE_ROLLFORWARD_SQL = f"""
WITH versions AS (
    SELECT *, if(is_deleted, 0, {_SHORTFALL}) AS amount FROM (SELECT DISTINCT * FROM order_changes)
    LEFT JOIN (SELECT order_id, sum({_SHORTFALL}) AS at_first FROM bronze_orders GROUP BY ALL)
        USING (order_id)
), bookings AS (
    SELECT order_time, {_SHORTFALL} AS arisen, 0 AS rise, false AS is_deleted FROM bronze_orders
    UNION ALL
    SELECT changed_at, 0, amount - coalesce(lag(amount) OVER made, at_first, 0), is_deleted
    FROM versions WINDOW made AS (PARTITION BY order_id ORDER BY changed_at, change_id)
), months AS (
    SELECT {sql.ORDER_MONTH} AS ledger_month, sum(arisen) AS arisen_usd,
        sum(greatest(rise, 0)) AS raised_usd,
        sum(if(is_deleted, 0, greatest(-rise, 0))) AS corrected_usd,
        sum(if(is_deleted, -rise, 0)) AS withdrawn_usd, sum(arisen + rise) AS net
    FROM bookings GROUP BY ALL
)
SELECT ledger_month, sum(net) OVER so_far - net AS opening_usd, * EXCLUDE (ledger_month, net),
    sum(net) OVER so_far AS closing_usd
FROM months WINDOW so_far AS (ORDER BY ledger_month NULLS FIRST)
"""
