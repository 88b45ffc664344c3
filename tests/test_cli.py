"""CLI tests on a small batch of CSV files. All customers and orders are synthetic."""

import pytest

from tests.support import collect_formatted
from tillwatch.cli import main
from tillwatch.queries.registry import QUERIES

DELIVERY = {
    "customers.csv": ['7,"Quill, Ada",ada@shop.invalid,Peru,40,2024-01-05,1'],
    "products.csv": ["3,Toys,Kite,20.00,8.00,12.00"],
    "order_items.csv": ["1,3,20.00,2,35.00", "1,3,20.00,two,40.00"],
    "orders.csv": ["1,7,2025-01-02 10:00:00,card,10,35.00,30.00,Peru,app,email"],
}


@pytest.fixture
def delivery(spark, tmp_path):
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    for file_name, records in DELIVERY.items():
        (input_dir / file_name).write_text("\n".join(["header", *records]))
    return str(input_dir)


def test_list_prints_all_queries(capsys):
    main(["list"])
    stdout = capsys.readouterr().out
    assert all(f"  {name}: " in stdout for name in QUERIES)


def test_audit_results_can_be_queried_with_different_policy(
    spark, delivery, store, tmp_path, capsys
):
    main(["audit", "--input", delivery, "--store", store.path, "--date", "2025-02-01"])
    main(["show", "--store", store.path, "quarantine_order_items"])
    assert "bad_value:quantity" in capsys.readouterr().out
    store.refresh()
    assert collect_formatted(store.read("headline")) == [
        (4, 1, "40.00", "35.00", "5.00", "1.50", 0, "35.00", "16.00")
    ]

    policy_path = tmp_path / "policy.toml"
    output_path = str(tmp_path / "output")
    policy_path.write_text("medium_risk_leakage_usd = 1.50\n")
    query = "SELECT risk_category FROM gold_customer_risk_profile"
    main(
        [
            "sql",
            "--store",
            store.path,
            "--policy",
            str(policy_path),
            "--output",
            output_path,
            query,
        ]
    )
    assert collect_formatted(spark.read.parquet(output_path)) == [("Medium",)]


def test_run_passes_date_option_to_query(spark, shop_dir, capsys):
    main(
        [
            "run",
            "gold_revenue_leakage_summary",
            "--data",
            shop_dir,
            "--date",
            "2026-07-04",
        ]
    )
    assert "2026-07-04" in capsys.readouterr().out


def test_summary_defaults_to_current_date(spark, shop_dir):
    summary_df = QUERIES["gold_revenue_leakage_summary"].run(spark, shop_dir)
    assert summary_df.filter("analysis_date = current_date()").count() == 1


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["enforce_table_schema", "--strict"], "1 schema violations"),
        (["silver_orders", "--strict"], "takes no --strict"),
        (["silver_orders"], "PATH_NOT_FOUND"),
        (["silver"], "no query silver"),
    ],
)
def test_invalid_input_exits_with_error_message(delivery, arguments, message):
    with pytest.raises(SystemExit, match=message):
        main(["run", "--data", delivery, *arguments])
