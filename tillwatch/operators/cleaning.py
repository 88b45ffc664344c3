"""Validate bronze rows for the clean layer. Every row gets exactly one ``outcome``."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tillwatch.functions.rules import first_matching_label
from tillwatch.operators.quality import (
    POSITIVE_LINE_COLUMNS,
    POSITIVE_ORDER_COLUMNS,
    find_duplicate_keys,
)
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy
from tillwatch.scale.copies import (
    DUPLICATE_COUNT_COL,
    collapse_duplicates,
    expand_duplicates,
)
from tillwatch.scale.joins import find_hot_keys, join_lookup
from tillwatch.scale.lineage import materialize

KEPT = "kept"
CONFLICTING_KEY = "conflicting_key"
DUPLICATE = "repeat"
INVALID_VALUE = "bad_value"
ORPHAN = "orphan"


def validate_unique_keys(df: DataFrame, key: str) -> DataFrame:
    """Mark one row per key as kept if its rows are identical, or all as conflicting if they differ.

    Duplicate keys are found from the key column alone, so only their rows are compared in full.
    """
    hot_keys = find_hot_keys(df, [key])
    duplicate_keys_df = materialize(find_duplicate_keys(df, key, "rows").select(key))
    # Null-safe joins add no implicit not-null filter, so both joins can reuse the same shuffle.
    unique_df, duplicates_df = (
        join_lookup(df, duplicate_keys_df, [key], how, null_safe=True, hot=hot_keys)
        for how in ("left_anti", "left_semi")
    )
    variants_df = collapse_duplicates(duplicates_df)

    def build_outcome_count(outcome: str, row_count: Column) -> Column:
        return struct(
            lit(outcome).alias("outcome"),
            row_count.cast("long").alias(DUPLICATE_COUNT_COL),
        )

    outcome_counts = when(
        col("variants").isNotNull(),
        array(build_outcome_count(CONFLICTING_KEY, col(DUPLICATE_COUNT_COL))),
    ).otherwise(
        array(
            build_outcome_count(KEPT, lit(1)),
            build_outcome_count(DUPLICATE, col(DUPLICATE_COUNT_COL) - 1),
        )
    )
    flagged_df = join_lookup(
        variants_df,
        find_duplicate_keys(variants_df, key, "variants"),
        [key],
        hot=hot_keys,
    )
    return unique_df.select(*df.columns, lit(KEPT).alias("outcome")).unionByName(
        expand_duplicates(flagged_df.select(*df.columns, inline(outcome_counts)))
    )


def validate_orders(
    orders_df: DataFrame,
    valid_customers_df: DataFrame,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Validate each order's key uniqueness, then its amounts and discount, then its customer key."""
    has_valid_discount = col("discount_pct").between(0, policy.possible_discount_pct)
    joined_df = _lookup_parent(
        validate_unique_keys(orders_df, "order_id"),
        valid_customers_df,
        "customer_id",
        orders_df,
    )
    row_outcome = _validation_outcome(
        _all_positive(POSITIVE_ORDER_COLUMNS) & has_valid_discount,
        col("found_customer_id"),
    )
    outcome = when(col("outcome") == KEPT, row_outcome).otherwise(col("outcome"))
    return joined_df.select(*orders_df.columns, outcome.alias("outcome"))


def validate_order_items(
    items_df: DataFrame, valid_orders_df: DataFrame, valid_products_df: DataFrame
) -> DataFrame:
    """Validate each line's amounts, then its order and product keys. Duplicate lines are allowed."""
    with_order_df = _lookup_parent(items_df, valid_orders_df, "order_id", items_df)
    joined_df = _lookup_parent(with_order_df, valid_products_df, "product_id", items_df)
    outcome = _validation_outcome(
        _all_positive(POSITIVE_LINE_COLUMNS),
        col("found_order_id") & col("found_product_id"),
    )
    return joined_df.select(*items_df.columns, outcome.alias("outcome"))


def _lookup_parent(
    df: DataFrame, parent_df: DataFrame, key: str, source_df: DataFrame
) -> DataFrame:
    """Add a ``found_<key>`` flag. Hot keys are sampled from ``source_df`` to avoid running a join."""
    parent_keys_df = parent_df.select(key, lit(True).alias(f"found_{key}"))
    return join_lookup(df, parent_keys_df, [key], hot=find_hot_keys(source_df, [key]))


def _all_positive(columns: tuple[str, ...]) -> Column:
    return reduce(and_, (col(column) > 0 for column in columns))


def _validation_outcome(has_valid_values: Column, has_parents: Column) -> Column:
    """Return the first failed check's label, or ``KEPT``. Unlike in the audits, nulls fail."""
    failure_conditions = {
        INVALID_VALUE: ~has_valid_values.eqNullSafe(True),
        ORPHAN: ~has_parents.eqNullSafe(True),
    }
    return first_matching_label(failure_conditions, KEPT)
