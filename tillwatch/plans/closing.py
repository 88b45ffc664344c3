"""Close a billing period by applying a delivery and its corrections to a published database."""

from functools import partial

from pyspark.sql import DataFrame, Row

from tillwatch.functions.money import REPORT_DECIMAL_TYPE
from tillwatch.functions.rules import HIGH
from tillwatch.plans import loading
from tillwatch.plans.corrections import apply_changes
from tillwatch.plans.publishing import TABLE_NAMES, Database
from tillwatch.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, Table
from tillwatch.session import run_concurrently
from tillwatch.sources.delivery import read_lines
from tillwatch.sources.store import Transaction, Store


def period_metrics_table_name(period: str) -> str:
    """Return the name of the table that stores a period's closing metrics."""
    return f"closing_{period}"


def close_period(
    database: Database, delivery_dir: str, changes: DataFrame, period: str = "current"
) -> DataFrame:
    """Apply a delivery, then the changes, and return the audit metrics after each stage.

    The stages are "stored", "delivered" and "corrected". A stage is skipped if its metrics are
    already persisted. Every step is idempotent, so an interrupted close can safely be rerun.
    Use a different ``period`` for the next delivery.
    """
    if not period.replace("-", "").replace("_", "").isalnum():
        raise ValueError(f"not a name for a period: {period!r}")
    store = database.store
    metrics_table = period_metrics_table_name(period)
    stages = {
        "stored": lambda: None,
        "delivered": partial(_apply_delivery, store, delivery_dir),
        "corrected": partial(_commit_changes, store, changes),
    }
    database.restore()
    completed_stages = (
        {row.stage for row in store.read(metrics_table).collect()}
        if metrics_table in store
        else set()
    )
    sales_cache = {}
    for stage, run_stage in stages.items():
        if stage not in completed_stages:
            run_stage()
            # Revenue and cost depend only on these two tables, which corrections do not modify.
            revisions = tuple(
                store.revision(t.bronze_name) for t in (ORDER_ITEMS, PRODUCTS)
            )
            if revisions not in sales_cache:
                sales_cache[revisions] = _query_revenue_and_cost(database)
            with store.commit() as commit:
                commit.append(
                    metrics_table,
                    _compute_stage_metrics(database, stage, sales_cache[revisions]),
                )
                for table in TABLE_NAMES:
                    commit.tie(table, metrics_table)
    return store.read(metrics_table)


def _apply_delivery(store: Store, folder: str) -> None:
    def read_table_lines(table: Table, log_table: str | None = None) -> DataFrame:
        return read_lines(
            store.spark,
            folder,
            table,
            log_table and loading.get_logged_files(store, log_table),
        )

    def upsert_table(commit: Transaction, table: Table) -> None:
        latest_records = loading.get_latest_valid_records(
            commit, read_table_lines(table), table
        )
        commit.upsert(table.bronze_name, latest_records, [table.key])

    order_lines = read_table_lines(ORDERS, loading.ORDER_LOAD_LOG)
    item_lines = read_table_lines(ORDER_ITEMS, loading.ITEM_FILE_LOG)
    with store.commit() as commit:
        upserts = [
            partial(upsert_table, commit, table) for table in (CUSTOMERS, PRODUCTS)
        ]
        run_concurrently(
            store.spark,
            [*upserts, partial(loading.append_item_files, commit, item_lines)],
        )
    loading.append_orders(store, order_lines)


def _commit_changes(store: Store, changes: DataFrame) -> None:
    with store.commit() as commit:
        apply_changes(commit, changes)


def _query_revenue_and_cost(database: Database) -> Row:
    return database.store.spark.sql(f"""
        SELECT
            (SELECT {_rounded_sum_sql("total_realized_revenue")}
                FROM {database.name}.gold_revenue_leakage_summary) AS revenue,
            (SELECT {_rounded_sum_sql("total_cost")} FROM {database.name}.gold_margin_performance) AS cost
    """).first()


def _compute_stage_metrics(
    database: Database, stage: str, revenue_and_cost: Row
) -> DataFrame:
    """Return one row of audit metrics for a stage.

    Silver has one row per bronze order, so a single scan yields both order count and leakage.
    """
    query = f"""
        SELECT '{stage}' AS stage, count(*) AS total_orders,
            {_rounded_sum_sql("discount_diff_usd")} AS discount_leakage_usd,
            CAST(:revenue AS {REPORT_DECIMAL_TYPE}) AS total_realized_revenue,
            CAST(:cost AS {REPORT_DECIMAL_TYPE}) AS total_cost,
            (SELECT count(*) FROM {database.name}.gold_customer_risk_profile
                WHERE risk_category = '{HIGH}') AS high_risk_customers
        FROM {database.name}.silver_orders
    """
    return database.store.spark.sql(query, args=revenue_and_cost.asDict())


def _rounded_sum_sql(column: str) -> str:
    return f"CAST(round(sum({column}), 2) AS {REPORT_DECIMAL_TYPE})"
