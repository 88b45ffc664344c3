"""Boundary tests for cross-table and time-based analyses, with hand-computed expected values."""

from datetime import date, datetime, timedelta

import pytest

from tests.support import (
    assert_same_table,
    create_bronze_layer,
    run_duckdb_query,
    collect_formatted,
)
from tillwatch.operators import (
    baskets,
    causes,
    channels,
    customers,
    duplicates,
    reconciliation,
)
from tillwatch.plans.layers import Layers
from tillwatch.queries.products import LOSS_LEADER_BASKETS_SQL
from tillwatch.sources.tables import read_bronze


def audited(spark, orders):
    return Layers(create_bronze_layer(spark, orders=orders)).silver_orders


def make_underbilled_order(amount, order_time, **columns):
    return dict(
        columns, order_time=order_time, subtotal_usd=amount, discount_pct=0, total_usd=0
    )


def test_detects_double_charges_at_any_time_of_day(spark):
    start = datetime(2024, 3, 9, 22)
    orders = [
        dict(
            order_id=n,
            customer_id=customer_id,
            total_usd=5,
            order_time=start + n * timedelta(seconds=gap_seconds),
        )
        for customer_id, gap_seconds in ((1, 600), (2, 601))
        for n in range(200)
    ]
    double_charges_df = duplicates.find_double_charges(
        create_bronze_layer(spark, orders=orders * 2).orders
    )
    pairs = collect_formatted(
        double_charges_df, "customer_id", "previous_order_id", "order_id"
    )
    assert sorted(pairs) == [(1, n, n + 1) for n in range(199)]


def test_rolling_window_spans_thirty_calendar_days(spark):
    days = ["2024-01-01 23:59", "2024-01-30", "2024-01-31"]
    orders = [
        make_underbilled_order(amount, day, customer_id=1)
        for amount, day in zip((99, 1, 1), days)
    ]
    rolling_df = customers.compute_rolling_risk(audited(spark, orders)).orderBy(
        "order_date"
    )
    assert collect_formatted(
        rolling_df, "orders_30d", "leakage_30d", "risk_category"
    ) == [
        (1, "99.00", "Low"),
        (2, "100.00", "Medium"),
        (2, "2.00", "Low"),
    ]


def test_spike_requires_recent_baseline_and_must_exceed_five_times_baseline(spark):
    cases = {
        "spike": (840, "2024-01-02", "150.01"),
        "exactly five times": (840, "2024-01-02", 150),
        "at the floor": (0, "2024-01-02", 100),
        "no recent orders": (0, "2024-01-01", 900),
    }
    orders = [
        make_underbilled_order(amount, order_time, source=source)
        for source, (prior_amount, prior_date, current_amount) in cases.items()
        for amount, order_time in (
            (prior_amount, prior_date),
            (current_amount, "2024-01-30"),
        )
    ]
    spikes_df = channels.detect_daily_spikes(
        channels.compute_daily_under_billing(audited(spark, orders))
    )
    assert collect_formatted(spikes_df) == [
        ("spike", date(2024, 1, 30), 1, "150.01", "30.00")
    ]


def test_month_after_gap_has_null_change_but_adds_to_running_total(spark):
    orders = [
        make_underbilled_order(10, "2023-12-31"),
        make_underbilled_order(-4, "2024-01-01"),
        make_underbilled_order(1, "2024-03-01"),
    ]
    trend_df = channels.compute_monthly_trend(audited(spark, orders)).orderBy(
        "order_month"
    )
    assert collect_formatted(
        trend_df, "over_billed_usd", "change_usd", "running_leakage_usd"
    ) == [
        ("0.00", None, "10.00"),
        ("4.00", "-14.00", "6.00"),
        ("0.00", None, "7.00"),
    ]


def test_order_matching_any_customer_country_is_not_flagged(spark):
    order_countries = ["Chad", " PERU ", "Perú", "", None]
    bronze = create_bronze_layer(
        spark,
        orders=[
            dict(order_id=n, customer_id=1, country=country)
            for n, country in enumerate(order_countries)
        ],
        customers=[
            dict(customer_id=1, country=country) for country in ("Chad", "Peru", None)
        ],
    )
    inconsistencies_df = reconciliation.find_customer_inconsistencies(
        bronze.orders, bronze.customers
    )
    assert sorted(collect_formatted(inconsistencies_df)) == [
        (2, 1, "country_differs"),
        (3, 1, "country_differs"),
    ]


def test_links_accounts_transitively_by_email_and_identity_ignoring_blanks(spark):
    # Synthetic customer data.
    person = dict(name="Ada Quill", age=40, country="Peru")
    accounts = [
        dict(customer_id=1, email="ada@shop.invalid"),
        dict(person, customer_id=2, email=" ADA@shop.invalid"),
        dict(person, customer_id=3, email=" "),
        dict(person, customer_id=4, email="", age=None),
        dict(person, customer_id=5, age=None),
    ]
    groups_df = customers.find_linked_account_groups(
        create_bronze_layer(spark, customers=accounts * 2).customers,
        audited(
            spark, [make_underbilled_order(60, None, customer_id=n) for n in (1, 3, 4)]
        ),
    )
    assert sorted(collect_formatted(groups_df)) == [
        (n, 1, 3, 2, "120.00") for n in (1, 2, 3)
    ]


def test_classifies_incorrect_order_totals_by_cause(spark):
    expected = {
        "0": "not_billed",
        "-80": "sign_reversed",
        "100": "discount_ignored",
        "64": "discount_applied_twice",
        "79.98": "rounding",
        "86.40": "whole_percent_added",
        "72": "further_discount",
        "75": "whole_dollars_off",
        "79.50": "unexplained",
    }
    orders = [
        dict(source=billed, subtotal_usd=100, discount_pct=20, total_usd=billed)
        for billed in (*expected, "79.99", None)
    ]
    errors_df = causes.classify_order_errors(audited(spark, orders))
    assert dict(collect_formatted(errors_df, "source", "cause")) == expected


def test_distinguishes_incorrect_from_unauditable_line_items(spark):
    line_items = [
        dict(unit_price_usd=10, quantity=quantity, line_total_usd=billed)
        for quantity, billed in ((3, 30), (3, 10), (3, 40), (3, 25), (None, 7))
    ]
    layers = Layers(create_bronze_layer(spark, order_items=line_items))
    assert sorted(
        collect_formatted(causes.classify_line_errors(layers.silver_order_items))
    ) == [
        ("other_quantity", 1, "0.00", "10.00"),
        ("quantity_ignored", 1, "20.00", "0.00"),
        ("unexplained", 1, "5.00", "0.00"),
    ]
    unaudited_df = causes.summarize_unaudited_revenue(
        layers.bronze.orders, layers.bronze.order_items
    )
    assert collect_formatted(unaudited_df) == [
        ("bronze_order_items", "quantity", 1, "7.00")
    ]


def test_other_quantity_cause_has_one_cent_tolerance(spark):
    totals = ["39.98", "39.99", "40.01", "40.02"]
    line_items = [
        dict(unit_price_usd=10, quantity=3, line_total_usd=billed) for billed in totals
    ]
    errors_df = causes.classify_line_errors(
        Layers(create_bronze_layer(spark, order_items=line_items)).silver_order_items
    )
    assert sorted(collect_formatted(errors_df, "cause", "row_count")) == [
        ("other_quantity", 2),
        ("unexplained", 2),
    ]


@pytest.mark.parametrize("largest_paired", [0, 3])
def test_loss_leaders_match_sql_when_large_baskets_skip_pair_generation(
    spark, any_dir, largest_paired
):
    bronze = read_bronze(spark, any_dir)
    loss_leaders_df = baskets.find_loss_leaders(
        bronze.order_items, bronze.products, largest_paired
    )
    assert_same_table(
        loss_leaders_df, run_duckdb_query(any_dir, LOSS_LEADER_BASKETS_SQL)
    )
