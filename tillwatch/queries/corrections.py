"""Jobs that apply ``order_changes`` to stored tables incrementally, in batches of new files."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans import summaries
from tillwatch.plans.corrections import ORDER_HISTORY
from tillwatch.queries import sql
from tillwatch.queries.inputs import open_store
from tillwatch.schemas import CUSTOMERS, ORDER_CHANGES, ORDERS
from tillwatch.sources.store import Store
from tillwatch.sources.tables import read_table, stream_table
from tillwatch.streaming.corrections import (
    apply_order_corrections,
    maintain_order_history,
)


def _build_corrected_store(
    spark: SparkSession, data_dir: str, store_dir: str | None, *kept: summaries.Summary
) -> Store:
    store = open_store(spark, store_dir)
    store.seed(ORDERS.bronze_name, read_table(spark, data_dir, ORDERS), ORDERS.key)
    apply_order_corrections(
        stream_table(spark, data_dir, ORDER_CHANGES), store, kept
    ).catch_up()
    return store


def merge_order_changes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge all inserts, updates and deletes into the stored orders and return the result."""
    return _build_corrected_store(spark, data_dir, store_dir).read(ORDERS.bronze_name)


MERGE_ORDER_CHANGES_SQL = f"SELECT * FROM {sql.CORRECTED_ORDERS}"


def refresh_customer_risk(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update the stored risk tiers after corrections and return customers whose tier changed."""
    summary = summaries.define_customer_risk(read_table(spark, data_dir, CUSTOMERS))
    store = _build_corrected_store(spark, data_dir, store_dir, summary)
    return summaries.find_tier_changes(
        store.read(summary.opening_name), store.read(summary.name)
    )


REFRESH_CUSTOMER_RISK_SQL = f"""
SELECT coalesce(old.customer_id, new.customer_id) AS customer_id,
    coalesce(old.country, new.country) AS country,
    old.risk_category AS risk_before, new.risk_category AS risk_after,
    old.total_dis_leakage AS leakage_before, new.total_dis_leakage AS leakage_after
FROM {sql.risk_profiles()} AS old FULL JOIN {sql.risk_profiles(sql.CORRECTED_ORDERS)} AS new
    ON old.customer_id = new.customer_id AND old.country IS NOT DISTINCT FROM new.country
WHERE risk_before IS DISTINCT FROM risk_after
"""


def restate_monthly_leakage(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Restate the stored monthly metrics after corrections and return before and after values."""
    summary = summaries.define_monthly_billing()
    store = _build_corrected_store(spark, data_dir, store_dir, summary)
    return summaries.build_restatement(
        store.read(summary.opening_name), store.read(summary.name)
    )


RESTATE_MONTHLY_LEAKAGE_SQL = f"""
SELECT {sql.ORDER_MONTH} AS order_month,
    count(*) FILTER (is_old) AS orders_before, count(*) FILTER (NOT is_old) AS orders_after,
    {sql.total("if(is_old, total_usd, NULL)")} AS billed_before,
    {sql.total("if(is_old, NULL, total_usd)")} AS billed_after,
    {sql.total(f"if(is_old, {sql.LEAKAGE}, NULL)")} AS leakage_before,
    {sql.total(f"if(is_old, NULL, {sql.LEAKAGE})")} AS leakage_after
FROM (
    SELECT *, true AS is_old FROM bronze_orders
    UNION ALL SELECT *, false FROM {sql.CORRECTED_ORDERS}
)
GROUP BY ALL
"""


def stream_corrected_channel_leakage(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Incrementally update the per-channel discount metrics from the corrections stream."""
    summary = summaries.define_channel_abuse()
    return _build_corrected_store(spark, data_dir, store_dir, summary).read(
        summary.name
    )


STREAM_CORRECTED_CHANNEL_LEAKAGE_SQL = f"""
SELECT source, {sql.ABUSE_METRICS} FROM {sql.CORRECTED_ORDERS} GROUP BY ALL
"""


def order_version_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update and return the SCD Type 2 history of corrected orders.

    Each row is one order version with its validity interval and discount status.
    """
    store = open_store(spark, store_dir)
    maintain_order_history(
        stream_table(spark, data_dir, ORDER_CHANGES), store
    ).catch_up()
    return store.read(ORDER_HISTORY)


ORDER_VERSION_HISTORY_SQL = f"""
SELECT change_id, order_id, row_number() OVER versions AS version_no,
    changed_at AS valid_from, lead(changed_at) OVER versions AS valid_to, is_deleted,
    if(is_deleted, NULL, {sql.LEAKAGE})::DECIMAL(21,6) AS discount_diff_usd,
    if(is_deleted, NULL, {sql.DISCOUNT_STATUS}) AS discount_status
FROM (SELECT DISTINCT * FROM order_changes)
WINDOW versions AS (PARTITION BY order_id ORDER BY changed_at, change_id)
"""
