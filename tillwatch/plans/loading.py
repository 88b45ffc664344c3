"""Load CSV deliveries into bronze tables. Every record is either loaded or quarantined."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    when,
)

from tillwatch.functions.money import total
from tillwatch.functions.rules import PRICE_MISMATCH, first_matching_label
from tillwatch.operators.quality import find_duplicate_keys
from tillwatch.operators.silver import audit_order_items, audit_products
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy
from tillwatch.scale.joins import join_lookup
from tillwatch.scale.lineage import materialize, release_materialized
from tillwatch.schemas import BRONZE_TABLES, ORDER_ITEMS, ORDERS, PRODUCTS, Table
from tillwatch.session import run_concurrently
from tillwatch.sources.delivery import read_lines
from tillwatch.sources.records import (
    DUPLICATE_KEY,
    SOURCE_METADATA_COLS,
    is_valid,
    explode_validation_errors,
    parse_records,
)
from tillwatch.sources.store import Transaction, Store

ORDER_LOAD_LOG = "order_load_log"
ORDER_DELIVERY_QUARANTINE = "quarantine_order_deliveries"
DELIVERED_ORDERS = "delivered_orders"
ITEM_FILE_LOG = "item_file_log"
FULLY_LOADED_ITEM_FILES = "whole_item_files"
CATALOG_CHANGES = "catalog_changes"

_RECORD_POSITION_COLUMNS = ("file_name", "position")
_ORDER_OUTCOMES = ("rejected", "already_stored", "repeated", "appended")


class SchemaViolationError(ValueError):
    """Raised in strict mode when a delivery violates the declared schema."""


def quarantine_table_name(table: Table) -> str:
    """Return the name of the table that stores the quarantined records of ``table``."""
    return f"quarantine_{table.name}"


def violations_table_name(table: Table) -> str:
    """Return the name of the table that stores schema violations in a delivery of ``table``."""
    return f"violations_{table.name}"


def append_or_quarantine(
    commit: Transaction,
    records: DataFrame,
    table: Table,
    target_table: str,
    columns: list[str],
    passthrough_columns: Sequence[str] = (),
) -> list[DataFrame]:
    """Append ``columns`` of the valid records to ``target_table`` and quarantine invalid records.

    Returns the rows added to each of the two tables, including their ``passthrough_columns``.
    """
    quarantine_table = quarantine_table_name(table)
    route = when(is_valid(), target_table).otherwise(quarantine_table)
    columns_by_table = {
        target_table: columns,
        quarantine_table: [*SOURCE_METADATA_COLS, "reason"],
    }
    return commit.append_routed(records, route, columns_by_table, passthrough_columns)


def load_table(commit: Transaction, lines: DataFrame, table: Table) -> None:
    """Overwrite a bronze table with a delivery, in a single pass and without a shuffle."""
    commit.forget(table.bronze_name, quarantine_table_name(table))
    append_or_quarantine(
        commit, parse_records(lines, table), table, table.bronze_name, table.columns
    )


def load_delivery(store: Store, delivery_dir: str) -> None:
    """Overwrite all four bronze tables with the files in ``delivery_dir``, in one transaction."""
    with store.commit() as commit:
        loads = [
            partial(
                load_table, commit, read_lines(store.spark, delivery_dir, table), table
            )
            for table in BRONZE_TABLES
        ]
        run_concurrently(store.spark, loads)


def enforce_schema(
    store: Store, deliveries: Mapping[Table, DataFrame], strict: bool = False
) -> DataFrame:
    """Persist each schema violation with its record and return counts by table, column and rule.

    Raises:
        SchemaViolationError: If ``strict`` and any violation is found, after all are persisted.
    """

    def write_violations(commit: Transaction, table: Table) -> DataFrame:
        table_violations = _find_violations(deliveries[table], table)
        stored_violations = commit.replace(
            violations_table_name(table), table_violations
        )
        return stored_violations.withColumn("table_name", lit(table.name))

    with store.commit() as commit:
        violations_per_table = run_concurrently(
            store.spark,
            (partial(write_violations, commit, table) for table in deliveries),
        )
    violations = reduce(DataFrame.unionByName, violations_per_table)
    if strict and (violation_count := violations.count()):
        raise SchemaViolationError(
            f"{violation_count} schema violations, listed in {store.path}"
        )
    return violations.groupBy("table_name", "column_name", "rule").agg(
        count("*").alias("violations")
    )


def get_logged_files(store: Store, log_table: str) -> DataFrame | None:
    """Return the ``file_name`` column of a load log, or None if the log does not exist."""
    store.refresh()
    return store.read(log_table).select("file_name") if log_table in store else None


def append_orders(store: Store, lines: DataFrame) -> DataFrame:
    """Append orders from files that are not yet in the load log, and return the full log.

    Only the first valid record for each new order ID is appended, ordered by file name and
    position. The rest are quarantined with their outcome. The orders, quarantine and log tables are
    committed atomically, so a file is either loaded and logged or picked up by the next run.
    Overwriting the orders table also drops the log, which makes every file eligible for reloading.
    """
    if (logged_files := get_logged_files(store, ORDER_LOAD_LOG)) is not None:
        lines = join_lookup(lines, logged_files, ["file_name"], "left_anti")
    if ORDERS.bronze_name in store:
        store.ensure_buckets(ORDERS.bronze_name, ORDERS.key)
    records = materialize(parse_records(lines, ORDERS))
    classified = materialize(_classify_order_records(store, records))

    outcome = col("outcome")
    is_appended = outcome == "appended"
    file_names = lines.select("file_name").distinct()
    log_entries = (
        classified.unionByName(file_names, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            *(count_if(outcome == name).alias(name) for name in _ORDER_OUTCOMES),
            total(when(is_appended, col("total_usd"))).alias("appended_usd"),
        )
    )
    appended = classified.filter(is_appended)
    quarantined = classified.filter(~is_appended)
    append_args = [
        (ORDERS.bronze_name, appended.select(*ORDERS.columns), ORDERS.key),
        (
            DELIVERED_ORDERS,
            appended.select("order_id", *_RECORD_POSITION_COLUMNS),
            ORDERS.key,
        ),
        (
            ORDER_DELIVERY_QUARANTINE,
            quarantined.select(*SOURCE_METADATA_COLS, outcome, "reason"),
        ),
        (ORDER_LOAD_LOG, log_entries),
    ]
    with store.commit() as commit:
        run_concurrently(
            store.spark, (partial(commit.append, *args) for args in append_args)
        )
        commit.tie(
            ORDERS.bronze_name,
            DELIVERED_ORDERS,
            ORDER_DELIVERY_QUARANTINE,
            ORDER_LOAD_LOG,
        )
    release_materialized(records, classified)
    return store.read(ORDER_LOAD_LOG)


def append_items(
    commit: Transaction, records: DataFrame, policy: AuditPolicy = DEFAULT_POLICY
) -> None:
    """Append valid records to ``bronze_order_items``, quarantine the rest and log each file."""
    loaded, rejected = append_or_quarantine(
        commit,
        records,
        ORDER_ITEMS,
        ORDER_ITEMS.bronze_name,
        ORDER_ITEMS.columns,
        ["file_name"],
    )
    # Build the log from the written rows, because reusing ``records`` would parse the input again.
    written = loaded.unionByName(rejected, allowMissingColumns=True)
    is_mispriced = col("price_status") == PRICE_MISMATCH
    log_entries = (
        audit_order_items(written, policy)
        .groupBy("file_name")
        .agg(
            count_if(is_valid()).alias("loaded_rows"),
            count_if(~is_valid()).alias("rejected_rows"),
            count_if(is_valid() & is_mispriced).alias("price_mismatches"),
            total(when(is_valid(), col("line_total_usd"))).alias("billed_usd"),
        )
    )
    if ITEM_FILE_LOG in commit:
        # A line archive may split one file's lines across several batches.
        existing_entries = commit.read_matching(
            ITEM_FILE_LOG, written.select("file_name")
        )
        sum_exprs = (F.sum(column).alias(column) for column in log_entries.columns[1:])
        log_entries = (
            log_entries.unionByName(existing_entries)
            .groupBy("file_name")
            .agg(*sum_exprs)
        )
    commit.upsert(ITEM_FILE_LOG, log_entries, ["file_name"])
    dependent_tables = (
        ITEM_FILE_LOG,
        FULLY_LOADED_ITEM_FILES,
        quarantine_table_name(ORDER_ITEMS),
    )
    commit.tie(ORDER_ITEMS.bronze_name, *dependent_tables)


def append_item_files(commit: Transaction, lines: DataFrame) -> None:
    """Run ``append_items`` on whole files and log them so streams on the same store skip them."""
    append_items(commit, parse_records(lines, ORDER_ITEMS))
    commit.append(FULLY_LOADED_ITEM_FILES, lines.select("file_name").distinct())


def get_latest_valid_records(
    commit: Transaction, lines: DataFrame, table: Table
) -> DataFrame:
    """Return the last valid record for each key in a delivery, and quarantine invalid records."""
    staging_table = f"delivered_{table.name}"
    records = parse_records(lines, table)
    commit.forget(staging_table, quarantine_table_name(table))
    valid_records, _ = append_or_quarantine(
        commit,
        records,
        table,
        staging_table,
        [*_RECORD_POSITION_COLUMNS, *table.columns],
    )
    latest_record = max_by(struct(*table.columns), struct(*_RECORD_POSITION_COLUMNS))
    return (
        valid_records.groupBy(table.key)
        .agg(latest_record.alias("record"))
        .select("record.*")
    )


def upsert_catalog(
    store: Store, lines: DataFrame, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Upsert the last valid record for each product into the catalog.

    Returns the updated catalog with ``margin_status`` and ``row_origin``, which is "replaced" or
    "inserted" for rows written by this delivery and "stored" for unchanged rows.
    """
    key = [PRODUCTS.key]
    with store.commit() as commit:
        latest_records = get_latest_valid_records(commit, lines, PRODUCTS)
        existing_keys = commit.read(PRODUCTS.bronze_name).groupBy(key).count()
        row_origin = when(col("count").isNull(), "inserted").otherwise("replaced")
        changes = commit.replace(
            CATALOG_CHANGES,
            latest_records.join(existing_keys, key, "left").select(
                *PRODUCTS.columns, row_origin.alias("row_origin")
            ),
        )
        commit.upsert(PRODUCTS.bronze_name, changes.drop("row_origin"), key)

    catalog = audit_products(store.read(PRODUCTS.bronze_name), policy)
    return join_lookup(catalog, changes.select(*key, "row_origin"), key).select(
        *PRODUCTS.columns,
        "margin_status",
        coalesce("row_origin", lit("stored")).alias("row_origin"),
    )


def _find_violations(lines: DataFrame, table: Table) -> DataFrame:
    """Return one row per schema violation, including duplicate keys.

    Only the key and position of valid records are materialized. Their raw lines are looked up
    again if the key is duplicated.
    """
    records = parse_records(lines, table)
    if table.key is None:
        return explode_validation_errors(records)
    invalid_raw_line = when(~is_valid(), col("raw_line")).alias("raw_line")
    keyed_records = materialize(
        records.select(*_RECORD_POSITION_COLUMNS, invalid_raw_line, table.key, "reason")
    )
    duplicate_keys = find_duplicate_keys(keyed_records, table.key, "copies")
    duplicate_positions = join_lookup(
        keyed_records.select(*_RECORD_POSITION_COLUMNS, table.key),
        duplicate_keys,
        [table.key],
        "left_semi",
    )
    duplicates = lines.join(
        materialize(duplicate_positions), list(_RECORD_POSITION_COLUMNS), "left_semi"
    ).select(
        *_RECORD_POSITION_COLUMNS,
        make_valid_utf8("raw_line").alias("raw_line"),
        lit(f"{DUPLICATE_KEY}:{table.key}").alias("reason"),
    )
    return explode_validation_errors(
        keyed_records.filter(~is_valid()).drop(table.key).unionByName(duplicates)
    )


def _classify_order_records(store: Store, records: DataFrame) -> DataFrame:
    """Add an ``outcome`` to each record, retaining ``raw_line`` only for quarantined records.

    An order ID appended by an earlier run is classified as "repeated" rather than "already_stored",
    so the result does not depend on how files are split across runs.
    """
    key = [ORDERS.key]
    position = struct(*_RECORD_POSITION_COLUMNS)
    valid_records = records.filter(is_valid())
    key_status = valid_records.groupBy(key).agg(F.min(position).alias("first_place"))
    for flag_column, table_name in (
        ("is_stored", ORDERS.bronze_name),
        ("was_delivered", DELIVERED_ORDERS),
    ):
        if table_name in store:
            existing_keys = (
                store.read_matching(table_name, valid_records.select(key))
                .select(key)
                .distinct()
            )
            key_status = key_status.join(
                existing_keys.withColumn(flag_column, lit(True)), key, "left"
            )
        else:
            key_status = key_status.withColumn(flag_column, lit(None).cast("boolean"))
    outcome_conditions = {
        "rejected": ~is_valid(),
        "already_stored": col("is_stored") & col("was_delivered").isNull(),
        "repeated": col("was_delivered") | (position != col("first_place")),
    }
    classified = join_lookup(records, key_status, key).select(
        *records.columns,
        first_matching_label(outcome_conditions, "appended").alias("outcome"),
    )
    return classified.withColumn(
        "raw_line", when(col("outcome") != "appended", col("raw_line"))
    )
