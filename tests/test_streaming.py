"""Streaming jobs must match the batch result regardless of arrival order or interruptions."""

from datetime import date, datetime, timedelta
from shutil import copytree, ignore_patterns

import pytest

from tests.odd_data import generate_edge_case_tables
from tests.support import (
    assert_same_table,
    create_bronze_layer,
    run_duckdb_query,
    collect_formatted,
    collect_tuples,
    write_tables,
)
from tillwatch.plans import summaries
from tillwatch.queries import corrections, deliveries, sql, streams
from tillwatch.queries.registry import QUERIES
from tillwatch.schemas import CUSTOMERS, ORDER_CHANGES, ORDER_ITEMS, ORDERS
from tillwatch.sources.delivery import read_lines
from tillwatch.sources.tables import read_table, stream_table
from tillwatch.streaming.corrections import apply_order_corrections
from tillwatch.streaming.orders import (
    COUNTED_ORDERS,
    DISCOUNT_ALERTS,
    emit_discount_alerts,
)

STREAM_SOURCES = {
    "stream_order_items_csv": ["order_items_csv"],
    "stream_discount_alerts": ["bronze_orders"],
    "stream_product_leakage": ["bronze_order_items"],
    "stream_daily_discount_abuse": ["bronze_orders"],
    "stream_customer_risk": ["bronze_orders"],
    "stream_unmatched_orders": ["bronze_orders", "bronze_order_items"],
    "stream_discount_bursts": ["bronze_orders"],
    "stream_corrected_channel_leakage": ["order_changes"],
    "order_version_history": ["order_changes"],
    "merge_order_changes": ["order_changes"],
    "refresh_customer_risk": ["order_changes"],
    "restate_monthly_leakage": ["order_changes"],
}


@pytest.fixture
def data_dir(tmp_path):
    return str(tmp_path / "data")


@pytest.mark.parametrize("name", STREAM_SOURCES)
def test_matches_batch_after_late_data_and_restarts(
    spark, data_dir, store, stop_at_commit, name
):
    query = QUERIES[name]
    tables = generate_edge_case_tables(seed=1)
    stream_tables = {table: tables.pop(table) for table in STREAM_SOURCES[name]}
    write_tables(data_dir, tables)

    def write_batch(index):
        write_tables(
            data_dir, {table: rows[index::3] for table, rows in stream_tables.items()}
        )

    for index, committed in enumerate((True, False)):
        write_batch(index)
        with stop_at_commit(committed):
            query.run(spark, data_dir, store.path)
    write_batch(2)
    assert_same_table(
        query.run(spark, data_dir, store.path), run_duckdb_query(data_dir, query.sql)
    )


def test_incremental_orders_and_summaries_match_full_rebuild(spark, data_dir, store):
    tables = generate_edge_case_tables(seed=2)
    changes = tables.pop("order_changes")
    write_tables(data_dir, tables)
    for batch in (changes[::2], changes[1::2], changes[::3]):
        write_tables(data_dir, {"order_changes": batch})
    store.seed("bronze_orders", read_table(spark, data_dir, ORDERS))
    customers_df = read_table(spark, data_dir, CUSTOMERS)
    summary_defs = [
        summaries.define_customer_risk(customers_df),
        summaries.define_monthly_billing(),
    ]
    changes_stream = stream_table(spark, data_dir, ORDER_CHANGES, files_per_batch=1)
    job = apply_order_corrections(changes_stream, store, summary_defs)
    job.catch_up()

    assert job.last_batch() == 2
    expected = run_duckdb_query(
        data_dir, f"SELECT * FROM {sql.risk_profiles(sql.CORRECTED_ORDERS)}"
    )
    assert_same_table(store.read(summaries.CUSTOMER_RISK), expected)
    for name in (
        "merge_order_changes",
        "refresh_customer_risk",
        "restate_monthly_leakage",
    ):
        query = QUERIES[name]
        assert_same_table(
            query.run(spark, data_dir, store.path),
            run_duckdb_query(data_dir, query.sql),
        )


def test_out_of_order_update_does_not_restore_deleted_order(spark, data_dir, store):
    write_tables(data_dir, {"bronze_orders": [dict(order_id=1, total_usd=10)] * 2})
    for day, is_deleted, expected in (
        (2, True, []),
        (1, False, []),
        (3, False, [("3.00",)]),
    ):
        change = dict(
            change_id=day, changed_at=f"2025-01-0{day}", is_deleted=is_deleted
        )
        write_tables(
            data_dir, {"order_changes": [dict(change, order_id=1, total_usd=day)]}
        )
        merged_df = corrections.merge_order_changes(spark, data_dir, store.path)
        assert collect_formatted(merged_df, "total_usd") == expected


def test_stale_summary_catches_up_on_missed_changes(spark, data_dir, store):
    write_tables(
        data_dir,
        {"bronze_orders": [dict(order_id=1, total_usd=10)], "order_changes": []},
    )
    corrections.restate_monthly_leakage(spark, data_dir, store.path)
    change = dict(
        change_id=1, changed_at="2025-01-01", is_deleted=False, order_id=1, total_usd=7
    )
    write_tables(data_dir, {"order_changes": [change]})
    corrections.merge_order_changes(spark, data_dir, store.path)
    restated_df = corrections.restate_monthly_leakage(spark, data_dir, store.path)
    assert collect_formatted(restated_df, "billed_before", "billed_after") == [
        ("10.00", "7.00")
    ]


def test_resume_fails_when_checkpoint_is_missing(spark, odd_dir, tmp_path):
    streams.stream_discount_alerts(spark, odd_dir, str(tmp_path / "whole"))
    copytree(
        tmp_path / "whole", tmp_path / "partial", ignore=ignore_patterns("_checkpoints")
    )
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        streams.stream_discount_alerts(spark, odd_dir, str(tmp_path / "partial"))


def test_restatement_writes_only_changed_months(spark, store):
    def create_orders(*months):
        return create_bronze_layer(
            spark, orders=[dict(order_time=f"2024-0{m}-15") for m in months]
        ).orders

    monthly_summary = summaries.define_monthly_billing()
    with store.commit() as commit:
        monthly_summary.adjust(commit, create_orders(1, 2, 3))
    files_before = set(store.read(monthly_summary.name).inputFiles())
    with store.commit() as commit:
        monthly_summary.adjust(commit, added=create_orders(4), removed=create_orders(2))

    updated_df = store.read(monthly_summary.name)
    written_df = spark.read.parquet(*set(updated_df.inputFiles()) - files_before)
    assert sorted(collect_tuples(written_df, "order_month")) == [
        (date(2024, m, 1),) for m in (2, 4)
    ]
    assert sorted(collect_tuples(updated_df, "order_month")) == [
        (date(2024, m, 1),) for m in (1, 3, 4)
    ]


def test_late_order_merges_two_bursts(spark, data_dir, store):
    def ingest_and_get_bursts(*times):
        orders = [
            dict(
                order_id=int(time),
                customer_id=1,
                order_time=f"2024-05-01T{time}",
                discount_pct=5,
            )
            for time in times
        ]
        write_tables(data_dir, {"bronze_orders": orders})
        rows = collect_tuples(
            streams.stream_discount_bursts(spark, data_dir, store.path)
        )
        return sorted(
            (f"{start:%H%M}", f"{end:%H%M}", count) for _, start, end, count, _ in rows
        )

    initial_bursts = ingest_and_get_bursts(
        "1000", "1010", "1020", "1120", "1130", "1140", "1211"
    )
    assert initial_bursts == [("1000", "1020", 3), ("1120", "1140", 3)]
    assert ingest_and_get_bursts("1050", "0930", "1000") == [("0930", "1140", 8)]


def test_small_merge_reads_affected_buckets_once(spark, data_dir, store, rows_read):
    def merge_changes(*order_ids):
        defaults = dict(changed_at="2025-01-01", is_deleted=False, total_usd=1)
        rows = [
            dict(defaults, change_id=order_id, order_id=order_id)
            for order_id in order_ids
        ]
        write_tables(data_dir, {"order_changes": rows})
        corrections.merge_order_changes(spark, data_dir, store.path)

    write_tables(data_dir, {"bronze_orders": [dict(order_id=i) for i in range(16_000)]})
    merge_changes(5)
    assert (
        0 < rows_read(store, lambda: merge_changes(1, 15_998))["bronze_orders"] < 2_300
    )


def test_new_guest_order_does_not_rescan_order_history(
    spark, data_dir, store, rows_read
):
    def ingest_orders(*order_ids):
        times = {n: datetime(2024, 1, 1) + timedelta(minutes=20 * n) for n in order_ids}
        rows = [
            dict(order_id=n, customer_id=0, order_time=times[n], discount_pct=5)
            for n in times
        ]
        write_tables(data_dir, {"bronze_orders": rows})
        return streams.stream_discount_bursts(spark, data_dir, store.path)

    ingest_orders(*range(20_000))
    read_counts = rows_read(store, lambda: ingest_orders(20_000))
    assert 0 < read_counts.total() < 2_000
    assert collect_tuples(ingest_orders(7), "total_orders") == [(20_001,)]


def test_daily_job_deduplicates_without_storing_payloads(
    spark, odd_dir, store, tmp_path
):
    streams.stream_daily_discount_abuse(spark, odd_dir, store.path)
    store.refresh()
    assert store.read(COUNTED_ORDERS).dtypes == [
        ("order_date", "date"),
        ("digest", "binary"),
    ]
    assert not list(tmp_path.rglob("state"))


def test_loads_csv_alongside_archive_and_rejects_duplicate_file(spark, tmp_path, store):
    # Synthetic records.
    lines = [
        dict(file_name="order_items_1.csv", line_no=n, raw_line="1,2,3,4,12")
        for n in (1, 2)
    ]
    landing_dir = write_tables(tmp_path / "landing", {"order_items_csv": lines})
    streams.stream_order_items_csv(spark, landing_dir, store.path)
    (tmp_path / "landing/order_items_2.csv").write_text("header\n5,6,7,1,7\n")
    log_df = streams.stream_order_items_csv(spark, landing_dir, store.path)
    assert sorted(collect_formatted(log_df, "billed_usd")) == [("12.00",), ("7.00",)]
    assert deliveries.load_order_items_csv(spark, landing_dir).count() == 2
    assert read_lines(spark, landing_dir, ORDER_ITEMS, loaded=log_df).count() == 0
    assert not any(
        ".csv" in f
        for f in read_lines(spark, landing_dir, ORDER_ITEMS, log_df).inputFiles()
    )

    (tmp_path / "landing/order_items_1.csv").write_text("header\n1,2,3,4,12\n")
    for job in (deliveries.load_order_items_csv, streams.stream_order_items_csv):
        with pytest.raises(ValueError, match="both as a file and in"):
            job(spark, landing_dir)


def test_ingests_csv_files_incrementally(spark, tmp_path, store):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    assert (
        collect_tuples(
            streams.stream_order_items_csv(spark, str(landing_dir), store.path)
        )
        == []
    )
    # Synthetic records; the last one is intentionally malformed.
    for name, record in (
        ("order_items_1.csv", "1,2,3,4,11"),
        ("order_items_2.csv", "1,2,x,4,12"),
    ):
        (landing_dir / name).write_text(f"9,9,9,9,81\n1,2,3,4,12\n{record}\n")
        log_df = streams.stream_order_items_csv(spark, str(landing_dir), store.path)
    assert sorted(collect_formatted(log_df)) == [
        ("order_items_1.csv", 2, 0, 1, "23.00"),
        ("order_items_2.csv", 1, 1, 0, "12.00"),
    ]
    store.refresh()
    assert store.read("bronze_order_items").count() == 3
    assert collect_tuples(store.read("quarantine_order_items"), "raw_line") == [
        ("1,2,x,4,12",)
    ]


def test_streaming_partitioned_table_preserves_partition_column(spark, tmp_path):
    orders = [
        dict(order_id=1, order_time="2024-05-01", source=source)
        for source in ("ads", "web")
    ]
    input_dir = str(tmp_path / "tables [1]")
    create_bronze_layer(spark, orders=orders).orders.write.parquet(
        f"{input_dir}/bronze_orders.parquet", partitionBy="source"
    )
    daily_df = streams.stream_daily_discount_abuse(
        spark, input_dir, f"{input_dir}/store"
    )
    assert sorted(collect_tuples(daily_df, "source", "total_orders")) == [
        ("ads", 1),
        ("web", 1),
    ]


def test_running_stream_deduplicates_alerts_for_redelivered_order(
    spark, data_dir, store
):
    order = dict(order_id=1, subtotal_usd=10, discount_pct=0, total_usd=9)
    write_tables(data_dir, {"bronze_orders": [order, order]})
    job = emit_discount_alerts(stream_table(spark, data_dir, ORDERS), store)
    streaming_query = job.start(processingTime="100 milliseconds")
    try:
        streaming_query.processAllAvailable()
        write_tables(data_dir, {"bronze_orders": [order, dict(order, total_usd=8)]})
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    alerts = collect_formatted(store.read(DISCOUNT_ALERTS), "discount_diff_usd")
    assert sorted(alerts) == [("1.000000",), ("2.000000",)]
