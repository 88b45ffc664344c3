"""Streaming jobs that process orders."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, sha2, substring, to_json, unhex

from tillwatch.functions.clock import to_day
from tillwatch.functions.rules import is_flagged
from tillwatch.operators import gold
from tillwatch.operators.bursts import BurstRule, select_discounted_orders
from tillwatch.operators.silver import audit_orders
from tillwatch.operators.totals import join_customers, aggregate_order_totals
from tillwatch.plans.bursts import DISCOUNT_BURSTS, extend_bursts
from tillwatch.plans.summaries import DAILY_ABUSE, define_daily_abuse
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy
from tillwatch.scale.lineage import materialize, release_materialized
from tillwatch.sources.store import Transaction, Store
from tillwatch.streaming.sink import StreamJob, deduplicate_stream

DISCOUNT_ALERTS = "discount_alerts"
LIVE_CUSTOMER_RISK = "live_customer_risk"
COUNTED_ORDERS = "counted_orders"


def emit_discount_alerts(
    orders_df: DataFrame, store: Store, policy: AuditPolicy = DEFAULT_POLICY
) -> StreamJob:
    """Append one row to ``DISCOUNT_ALERTS`` per flagged order, ignoring duplicate deliveries."""
    alerts_df = (
        audit_orders(orders_df, policy)
        .filter(is_flagged())
        .select("order_id", "customer_id", "discount_status", "discount_diff_usd")
    )

    def append_batch(txn: Transaction, new_alerts_df: DataFrame) -> None:
        txn.append(DISCOUNT_ALERTS, new_alerts_df)

    return StreamJob(
        deduplicate_stream(alerts_df), store, DISCOUNT_ALERTS, append_batch
    )


def maintain_daily_abuse(
    orders_df: DataFrame, store: Store, policy: AuditPolicy = DEFAULT_POLICY
) -> StreamJob:
    """Update ``DAILY_ABUSE``, counting late orders under their order date and duplicates only once.

    The deduplication state in ``COUNTED_ORDERS`` holds only each row's date and a 128-bit digest.
    A duplicate has the same date as its original, so each batch only looks up the dates it contains.
    """
    summary = define_daily_abuse(policy)
    dedup_key = ["order_date", "digest"]

    def count_new_orders(txn: Transaction, batch_df: DataFrame) -> None:
        deduped_df = batch_df.distinct()
        if COUNTED_ORDERS in txn:
            counted_df = txn.read_matching(COUNTED_ORDERS, batch_df.select(dedup_key))
            deduped_df = deduped_df.join(counted_df, dedup_key, "left_anti")
        new_orders_df = materialize(deduped_df)
        txn.append(
            COUNTED_ORDERS, new_orders_df.select(dedup_key), bucket_by="order_date"
        )
        summary.adjust(txn, new_orders_df)
        release_materialized(new_orders_df)

    # Serialize as JSON so that nulls stay distinct from strings and values cannot act as delimiters.
    row_json = to_json(array(*(col(name).cast("string") for name in orders_df.columns)))
    digest = unhex(substring(sha2(row_json, 256), 1, 32))
    dated_df = orders_df.filter(col("order_time").isNotNull())
    keyed_df = dated_df.withColumns(
        {"order_date": to_day("order_time"), "digest": digest}
    )
    return StreamJob(keyed_df, store, DAILY_ABUSE, count_new_orders)


def maintain_customer_risk(
    orders_df: DataFrame,
    customers_df: DataFrame,
    store: Store,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> StreamJob:
    """Upsert the risk profile of each customer with new orders into ``LIVE_CUSTOMER_RISK``."""

    def upsert_batch(txn: Transaction, updated_totals_df: DataFrame) -> None:
        profiles_df = gold.build_risk_profile(
            join_customers(updated_totals_df, customers_df), policy
        )
        txn.upsert(
            LIVE_CUSTOMER_RISK, profiles_df, ["customer_id"], bucket_by="customer_id"
        )

    totals_df = aggregate_order_totals(audit_orders(orders_df, policy), "customer_id")
    return StreamJob(totals_df, store, LIVE_CUSTOMER_RISK, upsert_batch)


def maintain_discount_bursts(
    orders_df: DataFrame, store: Store, rule: BurstRule = BurstRule()
) -> StreamJob:
    """Update ``DISCOUNT_BURSTS`` incrementally, rewriting only the bursts near a new order.

    Spark's session windows either drop late rows or process all of a customer's rows in one task,
    so session state is kept in stored tables instead.
    """
    process_batch = partial(extend_bursts, rule=rule)
    return StreamJob(
        select_discounted_orders(orders_df), store, DISCOUNT_BURSTS, process_batch
    )
