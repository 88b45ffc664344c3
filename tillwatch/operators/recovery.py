"""Revenue recovery: the rebilling worklist and the monthly ledger of outstanding leakage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, struct, when

from tillwatch.functions.clock import to_month_start
from tillwatch.functions.money import percent_to_fraction, coalesce_zero, round_amount
from tillwatch.functions.rules import (
    is_invalid_discount,
    first_matching_label,
    is_under_billed,
)
from tillwatch.operators.changes import CHANGE_SORT_KEY
from tillwatch.operators.silver import audit_order_items, audit_orders
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy
from tillwatch.scale.copies import DUPLICATE_COUNT_COL, collapse_duplicates
from tillwatch.scale.lineage import materialize
from tillwatch.scale.windows import add_bucketed_window_columns

_EXACT_DECIMAL_TYPE = "decimal(38,6)"
# Ledger movement types and the sign of their effect on the outstanding balance.
_MOVEMENT_SIGNS = {"arisen": 1, "raised": 1, "corrected": -1, "withdrawn": -1}


def build_rebilling_worklist(
    orders: DataFrame,
    items: DataFrame,
    changes: DataFrame,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the billing errors, net ``rebill_usd`` and ``action`` for each non-deleted order.

    Errors are reported at line, subtotal and discount level. An order's current state is its latest
    change record or, if it has none, its snapshot row with the highest amounts. An order is flagged
    for review if an amount is missing, its discount is invalid, or its lines contain possible
    duplicates and sum to more than its subtotal.
    """
    # Snapshot rows have a null change timestamp, so any change record takes precedence.
    order_version = struct(
        *CHANGE_SORT_KEY,
        "is_deleted",
        "total_usd",
        "subtotal_usd",
        "discount_pct",
        "customer_id",
    )
    current_orders = (
        orders.unionByName(changes, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(F.max(order_version).alias("order"))
        .select("order_id", "order.*")
        .filter(~col("is_deleted").eqNullSafe(True))
    )
    line_amounts = {
        "due": col("expected_linetotal_usd"),
        "billed": col("line_total_usd"),
    }
    line_totals = (
        audit_order_items(collapse_duplicates(items))
        .groupBy("order_id")
        .agg(
            *(
                when(
                    bool_and(amount.isNotNull()),
                    F.sum(amount * col(DUPLICATE_COUNT_COL)),
                ).alias(name)
                for name, amount in line_amounts.items()
            ),
            (F.max(DUPLICATE_COUNT_COL) > 1).alias("has_repeats"),
        )
    )
    discount_multiplier = 1 - percent_to_fraction(col("discount_pct"))
    rebill_amount = round_amount(col("due") * discount_multiplier - col("total_usd"))
    subtotal_error = round_amount(col("billed") - col("subtotal_usd"))
    may_be_double_counted = col("has_repeats") & (subtotal_error > policy.tolerance_usd)
    action_conditions = {
        "review": rebill_amount.isNull()
        | is_invalid_discount(policy)
        | may_be_double_counted,
        "rebill": rebill_amount > policy.tolerance_usd,
        "refund": rebill_amount < -policy.tolerance_usd,
    }
    return audit_orders(
        current_orders.join(line_totals, "order_id", "left"), policy
    ).select(
        "order_id",
        "customer_id",
        round_amount(col("due") - col("billed")).alias("line_error_usd"),
        subtotal_error.alias("subtotal_error_usd"),
        col("discount_diff_usd").alias("discount_error_usd"),
        rebill_amount.alias("rebill_usd"),
        first_matching_label(action_conditions, "none").alias("action"),
    )


def build_leakage_ledger(
    orders: DataFrame, changes: DataFrame, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the monthly opening balance, movements and closing balance of under-billing.

    A snapshot row's shortfall is booked in the month of the order. Each change record books the
    delta from the order's previous shortfall in the month of the change. Rows without a timestamp
    are grouped under a null month, which sorts first.
    """
    has_shortfall = is_under_billed(policy) & ~col("is_deleted").eqNullSafe(True)
    shortfall = (
        coalesce_zero(when(has_shortfall, col("discount_diff_usd")))
        .cast(_EXACT_DECIMAL_TYPE)
        .alias("amount")
    )
    audited_snapshot = audit_orders(orders.withColumn("is_deleted", lit(False)), policy)
    initial_entries = audited_snapshot.select(
        col("order_time").alias("time"), shortfall
    )

    # An order's snapshot shortfall has a null change timestamp, so it sorts before all its changes.
    baseline_shortfalls = (
        audited_snapshot.filter(has_shortfall)
        .groupBy("order_id")
        .agg(F.sum(shortfall).alias("amount"))
        .join(changes.select("order_id").distinct(), "order_id", "right")
    )
    version = struct(
        *CHANGE_SORT_KEY, "is_deleted", coalesce_zero("amount").alias("amount")
    )
    versions = materialize(
        audit_orders(changes, policy)
        .select("order_id", *CHANGE_SORT_KEY, "is_deleted", shortfall)
        .distinct()
        .unionByName(baseline_shortfalls, allowMissingColumns=True)
        .select("order_id", version.alias("version"))
    )
    transitions = add_bucketed_window_columns(
        versions, ["order_id"], ["version"], running={}, following={"change": "version"}
    ).filter(col("change").isNotNull())
    delta = col("change.amount") - col("version.amount")
    movement_conditions = {"raised": delta > 0, "withdrawn": col("change.is_deleted")}
    ledger_entries = transitions.select(
        col("change.changed_at").alias("time"),
        F.abs(delta).alias("amount"),
        first_matching_label(movement_conditions, "corrected").alias("kind"),
    ).unionByName(initial_entries.withColumn("kind", lit("arisen")))

    monthly_movements = ledger_entries.groupBy(
        to_month_start("time").alias("ledger_month")
    ).agg(
        *(
            coalesce_zero(F.sum(when(col("kind") == kind, col("amount")))).alias(
                f"{kind}_usd"
            )
            for kind in _MOVEMENT_SIGNS
        )
    )
    net_movement = sum(
        sign * col(f"{kind}_usd") for kind, sign in _MOVEMENT_SIGNS.items()
    )
    # An unpartitioned window is safe here because there is only one row per month.
    closing_balance = F.sum(net_movement).over(Window.orderBy("ledger_month"))
    return monthly_movements.select(
        "ledger_month",
        (closing_balance - net_movement).cast(_EXACT_DECIMAL_TYPE).alias("opening_usd"),
        *monthly_movements.columns[1:],
        closing_balance.cast(_EXACT_DECIMAL_TYPE).alias("closing_usd"),
    )
