"""Classify billing mismatches by root cause and measure the revenue that cannot be audited.

A cause is a common billing error that would have produced the billed amount. The first match wins,
so more specific causes are listed first. Every rule has a tolerance of one cent either way.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, try_divide, when

from tillwatch.functions.money import percent_to_fraction, total
from tillwatch.functions.rules import exceeds_tolerance, first_matching_label
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy
from tillwatch.schemas import ORDER_ITEMS, ORDERS

_ROUNDING_CENTS = 3
_COUPON_STEP_PCT = 5


def classify_order_errors(
    audited_orders_df: DataFrame, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate order total mismatches by channel and cause, including unflagged overcharges."""
    expected = col("expected_tota_usd")
    billed = col("total_usd")
    diff = col("discount_diff_usd")
    amounts_by_cause = {
        "not_billed": lit(0),
        "sign_reversed": -expected,
        "discount_ignored": col("subtotal_usd"),
        "discount_applied_twice": expected
        * (1 - percent_to_fraction(col("discount_pct"))),
        **_build_common_error_candidates(expected, billed, policy),
        "whole_dollars_off": expected - F.round(diff),
    }
    cause = _first_matching_cause(billed, amounts_by_cause, policy)
    return _aggregate_mismatches(audited_orders_df, diff, policy, "source", cause)


def classify_line_errors(
    audited_items_df: DataFrame, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate line total mismatches by cause."""
    expected = col("expected_linetotal_usd")
    billed = col("line_total_usd")
    unit_price = col("unit_price_usd")
    amounts_by_cause = {
        "not_billed": lit(0),
        "sign_reversed": -expected,
        "quantity_ignored": unit_price,
        "other_quantity": unit_price * _round_to_units(billed, unit_price),
        **_build_common_error_candidates(expected, billed, policy),
    }
    cause = _first_matching_cause(billed, amounts_by_cause, policy)
    return _aggregate_mismatches(
        audited_items_df, col("line_total_diff_usd"), policy, cause
    )


def summarize_unaudited_revenue(orders_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Count and total the rows whose amount cannot be recomputed, grouped by their null columns.

    A null input never produces a mismatch, so this revenue passes the audits unchecked.
    """

    def summarize_missing_inputs(
        df: DataFrame, table_name: str, *input_columns: str
    ) -> DataFrame:
        missing_columns = concat_ws(
            ",", *(when(col(name).isNull(), name) for name in input_columns)
        )
        return (
            df.filter(missing_columns != "")
            .groupBy(
                lit(table_name).alias("table_name"),
                missing_columns.alias("missing_columns"),
            )
            .agg(
                count("*").alias("row_count"),
                total(input_columns[-1]).alias("billed_usd"),
            )
        )

    order_summary_df = summarize_missing_inputs(
        orders_df, ORDERS.bronze_name, "discount_pct", "subtotal_usd", "total_usd"
    )
    return order_summary_df.unionByName(
        summarize_missing_inputs(
            items_df,
            ORDER_ITEMS.bronze_name,
            "unit_price_usd",
            "quantity",
            "line_total_usd",
        )
    )


def _build_common_error_candidates(
    expected: Column, billed: Column, policy: AuditPolicy
) -> dict[str, Column]:
    """Build candidate amounts for generic errors: rounding, a surcharge (e.g. tax), an extra coupon."""
    one_percent = percent_to_fraction(expected)
    coupon_step = percent_to_fraction(expected) * _COUPON_STEP_PCT
    return {
        "rounding": when(
            F.abs(expected - billed) < _ROUNDING_CENTS * policy.tolerance_usd, billed
        ),
        "whole_percent_added": when(
            billed > expected, one_percent * _round_to_units(billed, one_percent)
        ),
        "further_discount": when(
            billed < expected, coupon_step * _round_to_units(billed, coupon_step)
        ),
    }


def _round_to_units(amount: Column, unit: Column) -> Column:
    """Return ``amount / unit`` rounded to the nearest integer."""
    return F.round(try_divide(amount, unit)).try_cast("decimal(12,0)")


def _first_matching_cause(
    billed: Column, amounts_by_cause: dict[str, Column], policy: AuditPolicy
) -> Column:
    conditions = {
        cause: ~exceeds_tolerance(amount - billed, policy)
        for cause, amount in amounts_by_cause.items()
    }
    return first_matching_label(conditions, "unexplained").alias("cause")


def _aggregate_mismatches(
    df: DataFrame, diff: Column, policy: AuditPolicy, *keys: Column | str
) -> DataFrame:
    return (
        df.filter(exceeds_tolerance(diff, policy))
        .groupBy(*keys)
        .agg(
            count("*").alias("row_count"),
            total(when(diff > 0, diff)).alias("under_billed_usd"),
            total(when(diff < 0, -diff)).alias("over_billed_usd"),
        )
    )
