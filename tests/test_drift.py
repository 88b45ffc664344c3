"""Tests for the drift report: null, duplicate and invalid values, and single-pass parsing.

All CSV records, valid and invalid, are synthetic.
"""

from tests.support import create_bronze_layer, collect_tuples, write_tables
from tillwatch.operators import drift
from tillwatch.queries.periods import delivery_drift_report
from tillwatch.scale.lineage import materialize
from tillwatch.schemas import BRONZE_TABLES


def index_report_by_column(report):
    return {row[:2]: row[2:] for row in collect_tuples(report)}


def test_includes_duplicates_and_nulls_and_excludes_invalid_records(spark, tmp_path):
    empty_tables = {
        name: [] for t in BRONZE_TABLES for name in (t.bronze_name, f"{t.name}_csv")
    }
    stored_rows = [dict(product_id=1, category="toys", price_usd=5)] * 2 + [
        dict(product_id=2)
    ]
    valid_lines = [
        "1,toys,Top,5,,",
        "1,toys,Top,5,,",
        "2,Toys,Top,7,,",
        "3,toys ,Top,7,1,",
        "4,,,,,",
    ]
    invalid_lines = [
        ",keyless,Top,1,1,1",
        "5,unfit,Top,2,two,2",
        "6,cut",
        '7,"open,Top,3,3,3',
        "",
    ]
    lines = [
        dict(file_name="a.csv", line_no=line_no, raw_line=line)
        for line_no, line in enumerate(["header", *valid_lines, *invalid_lines], 1)
    ]
    data_dir = write_tables(
        tmp_path,
        {**empty_tables, "bronze_products": stored_rows, "products_csv": lines},
    )
    report = index_report_by_column(delivery_drift_report(spark, data_dir))
    assert len(report) == 17
    assert report["products", "category"] == (2, 4, 1, 1, 2, 0.5)
    assert report["products", "price_usd"] == (2, 4, 1, 1, 1, 0.5)
    assert report["products", "cost_usd"] == (0, 1, 3, 4, 1, None)
    assert report["orders", "source"] == (0, 0, 0, 0, 0, None)


def test_includes_all_delivered_rows_without_filter(spark):
    stored = create_bronze_layer(spark, customers=[{"marketing_opt_in": True}])
    delivered = create_bronze_layer(
        spark, customers=[{"marketing_opt_in": x} for x in (True, False, None)]
    )
    report = index_report_by_column(drift.compute_column_drift(stored, delivered))
    assert report["customers", "marketing_opt_in"] == (1, 2, 0, 1, 1, 0.5)


def test_each_record_is_split_into_fields_once(spark, odd_dir, monkeypatch):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(drift, "materialize", capture_plan_and_materialize)
    delivery_drift_report(spark, odd_dir)
    split_count = sum(plan.count("regexp_extract_all(") for plan in plans)
    assert split_count == len(BRONZE_TABLES)
