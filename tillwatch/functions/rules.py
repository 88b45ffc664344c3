"""Audit rules and status labels. Comparisons with null are never true, so missing values pass."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillwatch.policy import AuditPolicy

# Status and risk labels as they appear in published tables. Dashboards filter on these exact
# values, so the inconsistent case and punctuation must be preserved.
PASSED = "Ok"
PRICE_MISMATCH = "Price Mismatch"
INVALID_DISCOUNT = "Invalid_Discount"
DISCOUNT_MISMATCH = "Discount Mismatch"
MARGIN_PASSED = "OK"
NEGATIVE_MARGIN = "NEGATIVE_MARGIN"
MARGIN_MISMATCH = "MARGIN_MISMATCH"
HIGH, MEDIUM, LOW = "High", "Medium", "Low"
YES, NO = "Yes", "No"


def first_matching_label(
    cases: dict[str, Column], default: str | None = None
) -> Column:
    """Return the first label whose condition is true, or ``default`` if none match."""
    return coalesce(*(when(cond, label) for label, cond in cases.items()), lit(default))


def exceeds_tolerance(difference: Column, policy: AuditPolicy) -> Column:
    """Check whether the absolute difference exceeds the rounding tolerance."""
    return F.abs(difference) > policy.tolerance_usd


def is_invalid_discount(policy: AuditPolicy) -> Column:
    """Check whether an order's discount is negative or above the allowed maximum."""
    return ~col("discount_pct").between(0, policy.allowed_discount_pct)


def is_under_billed(policy: AuditPolicy) -> Column:
    """Check whether an audited order was billed below its discounted total, beyond tolerance."""
    return col("discount_diff_usd") > policy.tolerance_usd


def is_flagged() -> Column:
    """Check whether an audited order has an invalid discount or was under-billed."""
    return col("discount_status") != PASSED


def risk_tier(leakage: Column, order_count: Column, policy: AuditPolicy) -> Column:
    """Assign a customer's risk tier from unrounded leakage and order count.

    High requires both leakage and order count to exceed their thresholds. Leakage above the
    Medium range with too few orders matches neither tier, so it falls through to Low.
    """
    is_high = (leakage > policy.high_risk_leakage_usd) & (
        order_count > policy.high_risk_orders
    )
    is_medium = leakage.between(
        policy.medium_risk_leakage_usd, policy.high_risk_leakage_usd
    )
    return first_matching_label({HIGH: is_high, MEDIUM: is_medium}, LOW)


def percentile_band(rank: Column, peer_count: Column, policy: AuditPolicy) -> Column:
    """Assign a percentile band using integer arithmetic.

    ``rank`` is zero-based, and ``peer_count`` excludes the row itself.
    """
    cutoffs = {HIGH: policy.high_band_percentile, MEDIUM: policy.medium_band_percentile}
    return first_matching_label(
        {band: rank * 100 >= peer_count * cutoff for band, cutoff in cutoffs.items()},
        LOW,
    )
