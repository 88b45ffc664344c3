"""Tests for what the billing period close reads and how it handles nulls and duplicates.

All CSV records, including the malformed ones, are synthetic.
"""

import pytest

from tests.support import (
    SCHEMAS,
    assert_same_table,
    run_duckdb_query,
    create_raw_lines_df,
    collect_formatted,
    write_tables,
)
from tillwatch.plans import loading
from tillwatch.queries import periods
from tillwatch.schemas import ORDER_ITEMS


def close(store, base_dir, **tables):
    """Close a billing period and check it against the reference SQL. Omitted tables are empty."""
    data_dir = write_tables(
        base_dir / "tables", {**dict.fromkeys(SCHEMAS, []), **tables}
    )
    metrics_df = periods.close_billing_period(
        store.spark, data_dir, "frugal", store.path
    )
    assert_same_table(
        metrics_df, run_duckdb_query(data_dir, periods.CLOSE_BILLING_PERIOD_SQL)
    )
    store.refresh()
    return metrics_df


def test_close_writes_orders_once_and_aggregates_unchanged_line_items_once(
    spark, store, tmp_path, monkeypatch
):
    statements, original_sql = [], spark.sql

    def sql_spy(statement, **kwargs):
        statements.append(statement)
        return original_sql(statement, **kwargs)

    monkeypatch.setattr(spark, "sql", sql_spy)
    order = dict(order_id=1, subtotal_usd=10, discount_pct=0, total_usd=9)
    metrics_df = close(
        store,
        tmp_path,
        bronze_orders=[order, order, {"order_id": 2}],
        bronze_order_items=[dict(product_id=1, quantity=2, line_total_usd="-7.25"), {}],
        bronze_products=[dict(product_id=1, cost_usd=3)] * 2,
        products_csv=[dict(file_name="a.csv", line_no=2, raw_line="1,toys,Top,5,4,1")],
        order_changes=[
            dict(change_id=1, changed_at="2025-01-01", is_deleted=True, order_id=1)
        ],
    )
    assert set(collect_formatted(metrics_df)) == {
        ("stored", 3, "2.00", "-7.25", "12.00", 0),
        ("delivered", 3, "2.00", "-7.25", "8.00", 0),
        ("corrected", 1, None, "-7.25", "8.00", 0),
    }
    assert (
        sum(
            "FROM frugal.gold_margin_performance" in statement
            for statement in statements
        )
        == 2
    )
    written_dirs = {
        f"file:{file.parent}"
        for file in tmp_path.glob("store/bronze_orders/**/*.parquet")
    }
    assert written_dirs and written_dirs <= store.live_folders()


def test_revenue_and_cost_are_null_until_a_line_item_has_values(store, tmp_path):
    metrics_df = close(
        store,
        tmp_path,
        bronze_order_items=[{}, {}],
        order_items_csv=[dict(file_name="a.csv", line_no=2, raw_line=",,,,0")],
    )
    assert set(
        collect_formatted(metrics_df, "stage", "total_realized_revenue", "total_cost")
    ) == {
        ("stored", None, None),
        ("delivered", "0.00", None),
        ("corrected", "0.00", None),
    }


@pytest.mark.parametrize("bucket_by", [None, "order_id"])
def test_logs_ingested_files_without_reparsing(spark, store, rows_read, bucket_by):
    files = {
        "a.csv": ["1,2,3,4,12", "1,2,3,4,12", "1,2,3,4,11", ",,,,", "1,2,3,2.5,12", ""],
        "b.csv": ["1,2"],
        "c.csv": [],
    }
    store.seed("delivery", create_raw_lines_df(spark, files))
    store.seed(
        ORDER_ITEMS.bronze_name,
        spark.createDataFrame([], ORDER_ITEMS.schema),
        bucket_by,
    )
    raw_lines_df = store.read("delivery")

    def load():
        with store.commit() as commit:
            loading.append_item_files(commit, raw_lines_df)

    # Allow two scans: one to parse the lines and one to list the file names.
    assert 0 < rows_read(store, load)["delivery"] <= 2 * raw_lines_df.count()
    assert sorted(collect_formatted(store.read(loading.ITEM_FILE_LOG))) == [
        ("a.csv", 4, 1, 1, "35.00"),
        ("b.csv", 0, 1, 0, "0.00"),
    ]
    stored_df = store.read(ORDER_ITEMS.bronze_name)
    assert (stored_df.columns, stored_df.count()) == (ORDER_ITEMS.columns, 4)
