"""Streaming jobs that process order line items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, lit

from tillwatch.functions.money import round_amount
from tillwatch.functions.rules import first_matching_label
from tillwatch.operators import gold
from tillwatch.operators.silver import audit_order_items
from tillwatch.operators.totals import aggregate_line_totals, join_catalog
from tillwatch.plans.loading import ITEM_FILE_LOG, FULLY_LOADED_ITEM_FILES, append_items
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy
from tillwatch.scale.joins import join_lookup
from tillwatch.schemas import ORDER_ITEMS
from tillwatch.sources.records import parse_records
from tillwatch.sources.store import Transaction, Store
from tillwatch.streaming.sink import StreamJob

LIVE_PRODUCT_LEAKAGE = "live_product_leakage"
UNMATCHED_ORDERS = "unmatched_orders"


def ingest_item_files(
    lines_df: DataFrame, store: Store, policy: AuditPolicy = DEFAULT_POLICY
) -> StreamJob:
    """Append valid CSV records to ``bronze_order_items``, quarantine the rest and log each file."""

    def ingest_batch(txn: Transaction, records_df: DataFrame) -> None:
        if FULLY_LOADED_ITEM_FILES in txn:
            loaded_files_df = txn.read(FULLY_LOADED_ITEM_FILES)
            records_df = join_lookup(
                records_df, loaded_files_df, ["file_name"], "left_anti"
            )
        append_items(txn, records_df, policy)

    job = StreamJob(
        parse_records(lines_df, ORDER_ITEMS), store, ITEM_FILE_LOG, ingest_batch
    )
    return job.writing_to(ORDER_ITEMS.bronze_name)


def maintain_product_leakage(
    items_df: DataFrame, products_df: DataFrame, store: Store
) -> StreamJob:
    """Upsert the revenue leakage of each product with new sales into ``LIVE_PRODUCT_LEAKAGE``."""

    def upsert_batch(txn: Transaction, updated_totals_df: DataFrame) -> None:
        leakage_df = gold.build_product_leakage(
            join_catalog(updated_totals_df, products_df)
        )
        txn.upsert(
            LIVE_PRODUCT_LEAKAGE, leakage_df, ["product_id"], bucket_by="product_id"
        )

    totals_df = aggregate_line_totals(audit_order_items(items_df), "product_id")
    return StreamJob(totals_df, store, LIVE_PRODUCT_LEAKAGE, upsert_batch)


def maintain_unmatched_orders(
    orders_df: DataFrame, items_df: DataFrame, store: Store
) -> StreamJob:
    """Track the order IDs seen in only one of the two streams so far in ``UNMATCHED_ORDERS``.

    Uses a union and an aggregation instead of a stream-stream join, so the state holds one row per
    order ID rather than every row from both sides.
    """
    order_amounts_df = orders_df.select("order_id", col("total_usd").alias("billed"))
    item_amounts_df = items_df.select("order_id", col("line_total_usd").alias("billed"))
    match_status_df = (
        order_amounts_df.withColumn("is_line", lit(False))
        .unionByName(item_amounts_df.withColumn("is_line", lit(True)))
        .groupBy("order_id")
        .agg(
            first_matching_label(
                {"order": bool_and("is_line"), "lines": ~bool_or("is_line")}
            ).alias("missing_side"),
            count("*").alias("row_count"),
            round_amount(F.sum("billed")).alias("billed_usd"),
        )
    )

    def upsert_batch(txn: Transaction, batch_df: DataFrame) -> None:
        is_matched = col("missing_side").isNull()
        key_cols, resolved_df = ["order_id"], None
        if UNMATCHED_ORDERS in txn:
            # Most IDs match without ever being stored as unmatched, so they need no delete.
            resolved_df = batch_df.filter(is_matched).join(
                txn.read(UNMATCHED_ORDERS), key_cols, "left_semi"
            )
        txn.upsert(
            UNMATCHED_ORDERS,
            batch_df.filter(~is_matched),
            key_cols,
            removed=resolved_df,
        )

    return StreamJob(match_status_df, store, UNMATCHED_ORDERS, upsert_batch)
