"""Tests for batch job outputs, failure recovery and idempotency.

All CSV records in this module, including the malformed ones, are synthetic.
"""

from functools import partial

import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    assert_same_table,
    create_bronze_layer,
    run_duckdb_query,
    create_raw_lines_df,
    collect_formatted,
    collect_tuples,
)
from tests.test_specifications import ORDERED_QUERIES
from tillwatch.operators.quality import build_bronze_checks
from tillwatch.plans import audit, checking, loading
from tillwatch.plans.follow_up import compare_findings
from tillwatch.plans.layers import VIEW_NAMES, Layers
from tillwatch.plans.publishing import PUBLISHED_NAMES, Database
from tillwatch.queries import deliveries, periods, sql
from tillwatch.queries.layers import REPORTING_DATE, scan_layer
from tillwatch.queries.registry import QUERIES
from tillwatch.schemas import BRONZE_TABLES, ORDER_ITEMS, PRODUCTS
from tillwatch.session import run_concurrently
from tillwatch.sources.store import Store
from tillwatch.sources.tables import Bronze, read_bronze, read_table


def make_order_record(order_id, total):
    return f"{order_id},7,2025-01-01 10:00:00,card,0,{total},{total},Peru,app,email"


def test_load_quarantines_invalid_rows_with_reasons_and_is_idempotent(spark, store):
    lines_df = create_raw_lines_df(
        spark, {"a.csv": ["1,2,3,4,12", "1,2,3,4,12", "1,2,3,2.5,12", "", "1,2"]}
    )
    for _ in range(2):
        with store.commit() as commit:
            loading.load_table(commit, lines_df, ORDER_ITEMS)
    assert (
        collect_formatted(store.read("bronze_order_items"))
        == [(1, 2, "3.00", 4, "12.00")] * 2
    )
    assert sorted(collect_tuples(store.read("quarantine_order_items"))) == [
        ("a.csv", 4, "1,2,3,2.5,12", "bad_value:quantity"),
        ("a.csv", 6, "1,2", "malformed"),
    ]


def test_strict_schema_enforcement_raises_only_on_violations_after_storing_them(
    spark, store
):
    valid_files = {"a.csv": ["1,Toys,Kite,2,1,1"]}
    assert (
        collect_tuples(
            loading.enforce_schema(
                store, {PRODUCTS: create_raw_lines_df(spark, valid_files)}, True
            )
        )
        == []
    )
    invalid_df = create_raw_lines_df(
        spark, {**valid_files, "b.csv": ["+01,Toys,Kite,two,1,1", "1,Toys"]}
    )
    with pytest.raises(loading.SchemaViolationError, match="4 schema violations"):
        loading.enforce_schema(store, {PRODUCTS: invalid_df}, strict=True)
    assert set(collect_tuples(store.read("violations_products").drop("position"))) == {
        ("product_id", "duplicate_key", "a.csv", "1,Toys,Kite,2,1,1"),
        ("product_id", "duplicate_key", "b.csv", "+01,Toys,Kite,two,1,1"),
        ("price_usd", "bad_value", "b.csv", "+01,Toys,Kite,two,1,1"),
        (None, "malformed", "b.csv", "1,Toys"),
    }


def test_interrupted_incremental_order_load_matches_single_batch_load(
    spark, tmp_path, stop_at_commit
):
    files = {
        "a.csv": [
            make_order_record(*order) for order in ((1, 5), (2, "x"), (2, 10), (2, 11))
        ],
        "b.csv": [
            make_order_record(2, 12),
            make_order_record(1, 6),
            make_order_record(3, 20),
        ],
        "c.csv": [],
    }
    batch_store, incremental_store = (
        Store(spark, str(tmp_path / name)) for name in ("together", "singly")
    )
    for store in (batch_store, incremental_store):
        store.seed(
            "bronze_orders",
            create_bronze_layer(spark, orders=[{"order_id": 1}] * 2).orders,
        )
    loading.append_orders(batch_store, create_raw_lines_df(spark, files))
    for name, took_effect in (("a.csv", True), ("b.csv", False)):
        with stop_at_commit(took_effect):
            loading.append_orders(
                incremental_store, create_raw_lines_df(spark, {name: files[name]})
            )
    loading.append_orders(incremental_store, create_raw_lines_df(spark, files))

    for name in batch_store.names():
        assert_same_table(incremental_store.read(name), batch_store.read(name))
    assert sorted(
        collect_formatted(incremental_store.read(loading.ORDER_LOAD_LOG))
    ) == [
        ("a.csv", 1, 1, 1, 1, "10.00"),
        ("b.csv", 0, 1, 1, 1, "20.00"),
        ("c.csv", 0, 0, 0, 0, "0.00"),
    ]
    orders = collect_formatted(
        incremental_store.read("bronze_orders").orderBy("order_id"),
        "order_id",
        "total_usd",
    )
    assert orders == [(1, None), (1, None), (2, "10.00"), (3, "20.00")]
    assert incremental_store.read(loading.ORDER_DELIVERY_QUARANTINE).count() == 5


def test_catalog_upsert_is_atomic_and_idempotent(spark, store, stop_at_commit):
    existing_products = [
        dict(product_id=product_id, name="Old") for product_id in (1, 1, 2, 2)
    ]
    store.seed(
        "bronze_products",
        create_bronze_layer(spark, products=existing_products).products,
    )
    files = {"a.csv": ["3,,New,,,", "1,,Early,,,"], "b.csv": ["1,,,,,", "1,,Bad,x,,"]}
    lines_df = create_raw_lines_df(spark, files)
    with stop_at_commit(took_effect=False):
        loading.upsert_catalog(store, lines_df)
    assert (
        collect_tuples(Store(spark, store.path).read("bronze_products"), "name")
        == [("Old",)] * 4
    )

    for expected_origin in ("inserted", "replaced"):
        catalog_df = loading.upsert_catalog(store, lines_df).orderBy("product_id")
        assert collect_tuples(catalog_df, "name", "row_origin") == [
            (None, "replaced"),
            ("Old", "stored"),
            ("Old", "stored"),
            ("New", expected_origin),
        ]
        assert collect_tuples(store.read("quarantine_products"), "raw_line") == [
            ("1,,Bad,x,,",)
        ]


def test_error_in_one_check_does_not_block_other_checks(
    spark, store, odd_dir, tmp_path
):
    def read_with_missing_products(table):
        return read_table(spark, str(tmp_path) if table is PRODUCTS else odd_dir, table)

    with pytest.raises(ExceptionGroup) as exc_info:
        checking.run_checks(store, Bronze(read_with_missing_products))
    assert len(exc_info.value.exceptions) == 2
    for name in build_bronze_checks().keys() - {
        "duplicate_product_ids",
        "items_without_product",
    }:
        failures_df = store.read(checking.check_failures_table_name(name))
        assert_same_table(failures_df, run_duckdb_query(odd_dir, QUERIES[name].sql))


def test_clean_layer_passes_all_checks_and_accounts_for_every_row(
    spark, store, odd_dir
):
    bronze = read_bronze(spark, odd_dir)
    for _ in range(2):
        checking.build_clean_layer(store, bronze)
    clean_layer = Bronze(lambda table: store.read(checking.clean_table_name(table)))
    assert all(
        passed
        for (passed,) in collect_tuples(
            checking.run_checks(store, clean_layer), "passed"
        )
    )
    for (table, bronze_df), (_, clean_df) in zip(bronze, clean_layer):
        rejected_df = store.read(checking.rejected_table_name(table)).drop("outcome")
        assert_same_table(clean_df.unionByName(rejected_df), bronze_df)


def test_published_views_match_reference_queries(spark, store, odd_dir):
    database = Database(store, "published", analysis_date=REPORTING_DATE)
    for _ in range(2):
        database.publish(read_bronze(spark, odd_dir))
    for name in PUBLISHED_NAMES:
        reference_sql = (
            QUERIES[name].sql if name in VIEW_NAMES else f"SELECT * FROM {name}"
        )
        assert_same_table(database.read(name), run_duckdb_query(odd_dir, reference_sql))


def assert_published_tables_match_store(session, database, store):
    store.refresh()
    layers = Layers(Bronze(lambda table: store.read(table.bronze_name)))

    def assert_table_matches(name):
        expected_df = getattr(layers, name) if name in VIEW_NAMES else store.read(name)
        assert_same_table(session.sql(f"SELECT * FROM {database}.{name}"), expected_df)

    run_concurrently(
        session, (partial(assert_table_matches, name) for name in PUBLISHED_NAMES)
    )


def test_published_tables_reflect_job_commits_across_sessions(spark, tmp_path, odd_dir):
    store = Store(spark, str(tmp_path / "it's a store [1]"))
    other_session = spark.newSession()
    Database(store, "followed").publish(read_bronze(spark, odd_dir))
    for job, table in {
        "append_orders_delivery": "orders",
        "merge_order_changes": "orders",
        "upsert_product_catalog": "products",
        "stream_order_items_csv": "order_items",
    }.items():
        count_before = other_session.table(f"followed.silver_{table}").count()
        QUERIES[job].run(spark, odd_dir, store.path)
        assert_published_tables_match_store(other_session, "followed", store)
        count_after = store.read(f"bronze_{table}").count()
        assert (
            spark.table(f"followed.silver_{table}").count()
            == count_after
            != count_before
        )

    with pytest.raises(AnalysisException):
        spark.sql("INSERT INTO followed.bronze_order_items VALUES (1, 1, 5, 1, 5)")
    assert spark.sql("SHOW TABLES IN followed LIKE '_bronze_orders_*'").count() == 2
    spark.sql("DROP DATABASE followed CASCADE")
    new_session = spark.newSession()
    Database(Store(new_session, store.path), "followed").attach()
    assert_published_tables_match_store(spark, "followed", store)


def test_publish_preserves_database_location_and_existing_query_snapshot(spark, store):
    spark.sql("CREATE DATABASE theirs")
    original_metadata = spark.catalog.getDatabase("theirs")
    database = Database(store, "theirs")
    database.publish(create_bronze_layer(spark, products=[{"product_id": 1}]))
    snapshot_df = database.read("silver_products")
    database.publish(create_bronze_layer(spark, products=[{"product_id": 2}]))
    assert collect_tuples(snapshot_df, "product_id") == [(1,)]
    assert spark.catalog.getDatabase("theirs") == original_metadata


def test_scan_does_not_modify_existing_store(spark, store, odd_dir, tmp_path):
    database = Database(store, "scanned", analysis_date=REPORTING_DATE)
    database.publish(create_bronze_layer(spark, order_items=[{"line_total_usd": 7}]))
    files_before = set(tmp_path.rglob("*"))
    summary_df = scan_layer(
        spark, odd_dir, "gold_revenue_leakage_summary", "scanned", store.path
    )
    assert collect_formatted(summary_df, "analysis_date", "total_realized_revenue") == [
        (REPORTING_DATE, "7.00")
    ]
    assert set(tmp_path.rglob("*")) == files_before


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("append_orders_delivery", "bronze_orders"),
        ("restate_monthly_leakage", "bronze_orders"),
        ("merge_order_changes", "bronze_orders"),
        ("stream_order_items_csv", "bronze_order_items"),
    ],
)
def test_job_reprocesses_input_after_target_table_is_replaced(
    spark, store, odd_dir, job, table
):
    snapshots = []
    for _ in range(2):
        Database(store, "replaced").publish(read_bronze(spark, odd_dir))
        result_df = QUERIES[job].run(spark, odd_dir, store.path)
        assert_same_table(result_df, run_duckdb_query(odd_dir, QUERIES[job].sql))
        snapshots.append(spark.table(f"replaced.{table}").toArrow())
    assert_same_table(*snapshots)


def test_period_close_recovers_from_interruption_at_every_commit(
    spark, store, odd_dir, stop_at_commit, tmp_path
):
    def run_close_job(**kwargs):
        return periods.close_billing_period(
            spark, odd_dir, "closed", store.path, **kwargs
        )

    for took_effect in (True, True, False, True, True, True, True, True):
        with stop_at_commit(took_effect):
            run_close_job()
    expected = run_duckdb_query(odd_dir, periods.CLOSE_BILLING_PERIOD_SQL)
    assert_same_table(run_close_job(), expected)
    files_before = set(tmp_path.rglob("*"))
    assert_same_table(run_close_job(), expected)
    assert set(tmp_path.rglob("*")) == files_before

    QUERIES["stream_order_items_csv"].run(spark, odd_dir, store.path)
    (corrected_values,) = (
        row[1:] for row in collect_tuples(expected) if row[0] == "corrected"
    )
    assert [row[1:] for row in collect_tuples(run_close_job(period="next"))] == [
        corrected_values
    ] * 3


def test_audit_follow_up_rerun_is_read_only(spark, odd_dir, tmp_path):
    first_result = periods.audit_findings_follow_up(
        spark, odd_dir, "old", "new", str(tmp_path)
    ).toArrow()
    files_before = set(tmp_path.rglob("*"))
    rerun_df = periods.audit_findings_follow_up(
        spark, "nowhere", "old", "new", str(tmp_path)
    )
    assert_same_table(rerun_df, first_result)
    assert_same_table(compare_findings(spark.newSession(), "old", "new"), first_result)
    assert set(tmp_path.rglob("*")) == files_before


def test_each_database_reads_its_own_latest_published_version(spark, tmp_path):
    def publish_product(session, name, product_id):
        database = Database(Store(session, str(tmp_path / name)), name)
        database.publish(
            create_bronze_layer(session, products=[{"product_id": product_id}])
        )
        return database

    first_db = publish_product(spark, "first_shop", 1)
    second_db = publish_product(spark, "second_shop", 2)
    assert collect_tuples(second_db.read("silver_products"), "product_id") == [(2,)]
    assert collect_tuples(first_db.read("silver_products"), "product_id") == [(1,)]
    publish_product(spark.newSession(), "first_shop", 3)
    assert collect_tuples(first_db.read("silver_products"), "product_id") == [(3,)]


def test_shared_totals_scan_orders_and_order_items_once(
    spark, store, odd_dir, rows_read
):
    Database(store, "summed").publish(read_bronze(spark, odd_dir))
    layers = Layers(
        Bronze(lambda table: store.read(table.bronze_name)), share_totals=True
    )
    per_channel_view = "gold_discount_abuse_analysis"
    gold_views = [
        name
        for name in VIEW_NAMES
        if name.startswith("gold") and name != per_channel_view
    ]
    scanned_row_counts = rows_read(
        store, lambda: [getattr(layers, name).collect() for name in gold_views]
    )
    for table in ("bronze_orders", "bronze_order_items"):
        assert scanned_row_counts[table] == store.read(table).count()


def test_database_name_rejects_sql_injection(store):
    with pytest.raises(ValueError):
        Database(store, "billing LOCATION 'elsewhere'")


def test_full_audit_stores_checks_and_reports_after_interruption(
    spark, store, odd_dir, stop_at_commit
):
    with stop_at_commit(took_effect=True):
        audit.run_audit(store, odd_dir, "audited")
    summary_df = audit.run_audit(store, odd_dir, "audited")
    assert_same_table(
        summary_df, run_duckdb_query(odd_dir, deliveries.BILLING_AUDIT_FROM_CSV_SQL)
    )

    bronze_ctes = ", ".join(
        f"{table.bronze_name} AS {sql.valid_rows(table)}" for table in BRONZE_TABLES
    )
    results = {
        **{
            name: store.read(checking.check_failures_table_name(name))
            for name in build_bronze_checks()
        },
        **{
            name: store.read(audit.report_table_name(name))
            for name, query in QUERIES.items()
            if query.topic == "reports"
        },
        "gold_margin_performance": spark.table("audited.gold_margin_performance"),
    }
    assert len(results) == 21
    for name, actual_df in results.items():
        expected = run_duckdb_query(
            odd_dir, f"WITH {bronze_ctes} SELECT * FROM ({QUERIES[name].sql})"
        )
        assert_same_table(actual_df, expected)
        assert name not in ORDERED_QUERIES or collect_tuples(
            actual_df
        ) == collect_tuples(expected)
