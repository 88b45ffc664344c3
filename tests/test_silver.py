"""Boundary tests for row-level audit statuses, using hand-calculated expected values."""

from decimal import Decimal

from tests.support import create_bronze_layer, collect_formatted
from tillwatch import AuditPolicy
from tillwatch.operators import silver


def rows(columns, cases):
    return [dict(zip(columns, case)) for case in cases]


def test_line_total_has_one_cent_tolerance_in_both_directions(spark):
    input_cols = ("unit_price_usd", "quantity", "line_total_usd")
    cases = [
        ("10.00", 3, "29.99", "0.01", "Ok"),
        ("10.00", 3, "30.01", "-0.01", "Ok"),
        ("10.00", 3, "29.98", "0.02", "Price Mismatch"),
        ("10.00", 3, "30.02", "-0.02", "Price Mismatch"),
        ("10.00", None, "30.00", None, "Ok"),
    ]
    audited_df = silver.audit_order_items(
        create_bronze_layer(spark, order_items=rows(input_cols, cases)).order_items
    )
    assert (
        collect_formatted(
            audited_df, *input_cols, "line_total_diff_usd", "price_status"
        )
        == cases
    )


def test_invalid_discount_takes_precedence_and_overcharges_are_not_flagged(spark):
    input_cols = ("subtotal_usd", "discount_pct", "total_usd")
    cases = [
        ("100.00", "10.00", "89.99", "0.010000", "Ok"),
        ("19.99", "15.00", "16.98", "0.011500", "Discount Mismatch"),
        ("100.00", "10.00", "95.00", "-5.000000", "Ok"),
        ("100.00", "80.00", "20.00", "0.000000", "Ok"),
        ("100.00", "80.01", "10.00", "9.990000", "Invalid_Discount"),
        ("100.00", "-1.00", "101.00", "0.000000", "Invalid_Discount"),
        (None, "90.00", "10.00", None, "Invalid_Discount"),
        ("100.00", None, "90.00", None, "Ok"),
    ]
    audited_df = silver.audit_orders(
        create_bronze_layer(spark, orders=rows(input_cols, cases)).orders
    )
    assert (
        collect_formatted(
            audited_df, *input_cols, "discount_diff_usd", "discount_status"
        )
        == cases
    )


def test_negative_margin_takes_precedence_over_margin_mismatch(spark):
    input_cols = ("price_usd", "cost_usd", "margin_usd")
    cases = [
        ("10.00", "6.00", "4.01", "-0.01", "OK"),
        ("10.00", "6.00", "4.02", "-0.02", "MARGIN_MISMATCH"),
        ("10.00", "10.00", "0.00", "0.00", "OK"),
        ("10.00", "12.00", "5.00", "-7.00", "NEGATIVE_MARGIN"),
        ("10.00", None, "4.00", None, "OK"),
    ]
    audited_df = silver.audit_products(
        create_bronze_layer(spark, products=rows(input_cols, cases)).products
    )
    assert (
        collect_formatted(audited_df, *input_cols, "margin_diff_usd", "margin_status")
        == cases
    )


def test_audit_policy_overrides_default_thresholds(spark):
    input_cols = ("subtotal_usd", "discount_pct", "total_usd")
    orders_df = create_bronze_layer(
        spark, orders=rows(input_cols, [(100, 10, 89), (100, 60, 40)])
    ).orders
    policy = AuditPolicy(tolerance_usd=Decimal(1), allowed_discount_pct=Decimal(50))
    statuses = collect_formatted(
        silver.audit_orders(orders_df, policy), "discount_status"
    )
    assert statuses == [("Ok",), ("Invalid_Discount",)]
