"""Silver layer: bronze rows enriched with expected amounts and an audit status.

No rows are dropped, and there is no rounding or shuffle. A positive difference means under-billing.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwatch.functions import rules
from tillwatch.functions.money import percent_to_fraction
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy
from tillwatch.schemas import CUSTOMERS


def audit_order_items(
    items: DataFrame, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Recompute each line total from price and quantity, and flag mismatches in either direction."""
    expected_total = col("unit_price_usd") * col("quantity")
    line_total_diff = expected_total - col("line_total_usd")
    failure_conditions = {
        rules.PRICE_MISMATCH: rules.exceeds_tolerance(line_total_diff, policy)
    }
    return items.withColumns(
        {
            "expected_linetotal_usd": expected_total,
            "line_total_diff_usd": line_total_diff,
            "price_status": rules.first_matching_label(
                failure_conditions, rules.PASSED
            ),
        }
    )


def audit_orders(orders: DataFrame, policy: AuditPolicy = DEFAULT_POLICY) -> DataFrame:
    """Recompute order totals from subtotal and discount; flag invalid discounts and under-billing.

    Overcharged orders pass because they cause no revenue loss. The spelling of
    ``expected_tota_usd`` matches the published column name.
    """
    expected_total = col("subtotal_usd") * (
        1 - percent_to_fraction(col("discount_pct"))
    )
    failure_conditions = {
        rules.INVALID_DISCOUNT: rules.is_invalid_discount(policy),
        rules.DISCOUNT_MISMATCH: rules.is_under_billed(policy),
    }
    recomputed = orders.withColumns(
        {
            "expected_tota_usd": expected_total,
            "discount_diff_usd": expected_total - col("total_usd"),
        }
    )
    return recomputed.withColumn(
        "discount_status", rules.first_matching_label(failure_conditions, rules.PASSED)
    )


def audit_products(
    products: DataFrame, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Recompute catalog margins and flag those that are negative or differ from the recorded value."""
    expected_margin = col("price_usd") - col("cost_usd")
    margin_diff = expected_margin - col("margin_usd")
    failure_conditions = {
        rules.NEGATIVE_MARGIN: expected_margin < 0,
        rules.MARGIN_MISMATCH: rules.exceeds_tolerance(margin_diff, policy),
    }
    return products.withColumns(
        {
            "expected_margin": expected_margin,
            "margin_diff_usd": margin_diff,
            "margin_status": rules.first_matching_label(
                failure_conditions, rules.MARGIN_PASSED
            ),
        }
    )


def select_customer_columns(customers: DataFrame) -> DataFrame:
    """Select the columns declared in the customer schema. None of them need to be recomputed."""
    return customers.select(*CUSTOMERS.columns)
