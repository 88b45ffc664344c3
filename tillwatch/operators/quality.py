"""Data quality checks for bronze tables. Each returns its violations, so an empty result passes."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructField

from tillwatch.policy import DEFAULT_POLICY, AuditPolicy
from tillwatch.scale.joins import join_lookup
from tillwatch.sources.tables import Bronze

POSITIVE_LINE_COLUMNS = ("quantity", "unit_price_usd", "line_total_usd")
POSITIVE_ORDER_COLUMNS = ("subtotal_usd", "total_usd")


def find_duplicate_keys(df: DataFrame, key: str, count_col: str) -> DataFrame:
    """Return key values that appear in more than one row, with their row counts."""
    return df.groupBy(key).agg(count("*").alias(count_col)).filter(col(count_col) > 1)


def find_orphan_keys(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return distinct foreign key values with no matching parent row, including null."""
    return (
        children.select(key)
        .distinct()
        .join(parents.select(key).distinct(), key, "left_anti")
    )


def find_orders_without_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return distinct order and customer id pairs where the customer is null or unknown."""
    order_keys = orders.select("order_id", "customer_id")
    customer_ids = customers.select("customer_id").distinct()
    orphans = join_lookup(order_keys, customer_ids, ["customer_id"], "left_anti")
    return orphans.select(*order_keys.columns).distinct()


def find_nonpositive_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Return rows where any of the given columns is zero or negative."""
    return df.filter(reduce(or_, (col(column) <= 0 for column in columns)))


def find_invalid_discounts(
    orders: DataFrame, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return orders whose discount is negative or above ``policy.possible_discount_pct``."""
    return orders.filter(~col("discount_pct").between(0, policy.possible_discount_pct))


def build_bronze_checks(
    policy: AuditPolicy = DEFAULT_POLICY,
) -> dict[str, Callable[[Bronze], DataFrame]]:
    """Return the ten standard checks, keyed by name."""
    return {
        "duplicate_order_ids": lambda b: find_duplicate_keys(
            b.orders, "order_id", "orderid_cnt"
        ),
        "duplicate_customer_ids": lambda b: find_duplicate_keys(
            b.customers, "customer_id", "customerid_cnt"
        ),
        "duplicate_product_ids": lambda b: find_duplicate_keys(
            b.products, "product_id", "productid_cnt"
        ),
        "orders_without_customer": lambda b: find_orders_without_customer(
            b.orders, b.customers
        ),
        "items_without_order": lambda b: find_orphan_keys(
            b.order_items, b.orders, "order_id"
        ),
        "items_without_product": lambda b: find_orphan_keys(
            b.order_items, b.products, "product_id"
        ),
        "missing_customer_ids": lambda b: find_orphan_keys(
            b.orders, b.customers, "customer_id"
        ),
        "nonpositive_order_items": lambda b: find_nonpositive_rows(
            b.order_items, *POSITIVE_LINE_COLUMNS
        ),
        "nonpositive_order_totals": lambda b: find_nonpositive_rows(
            b.orders, *POSITIVE_ORDER_COLUMNS
        ),
        "out_of_range_discounts": lambda b: find_invalid_discounts(b.orders, policy),
    }


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Compute exact row, null, blank string and distinct counts per column in a single scan.

    All four metrics are derived from one count per distinct value. With a ``count_distinct`` per
    column, each task would hold a grouping field and aggregation buffers for every column for each
    distinct value, and would quickly spill.
    """
    # Unpivot into one value column per data type, so values are compared without casting.
    data_types = dict.fromkeys(field.dataType for field in df.schema)
    value_col_by_type = {
        data_type: f"value_{i}" for i, data_type in enumerate(data_types)
    }

    def build_unpivot_struct(index: int, field: StructField) -> Column:
        values = (
            (
                col(field.name)
                if data_type == field.dataType
                else lit(None).cast(data_type)
            ).alias(value_col)
            for data_type, value_col in value_col_by_type.items()
        )
        return struct(lit(index).alias("field"), *values)

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    def build_profile_struct(index: int, field: StructField) -> Column:
        matches_field = col("field") == index
        value = col(value_col_by_type[field.dataType])
        is_blank = trim(value) == "" if field.dataType == StringType() else lit(False)
        return struct(
            lit(field.name).alias("column_name"),
            count_rows_where(matches_field).alias("row_count"),
            count_rows_where(matches_field & value.isNull()).alias("null_count"),
            count_rows_where(matches_field & is_blank).alias("blank_count"),
            count_if(matches_field & value.isNotNull()).alias("distinct_count"),
        )

    unpivoted = df.select(
        inline(array(*(build_unpivot_struct(*entry) for entry in enumerate(df.schema))))
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).count()
    profiles = (build_profile_struct(*entry) for entry in enumerate(df.schema))
    return value_counts.agg(array(*profiles).alias("profiles")).select(
        lit(table_name).alias("table_name"), inline("profiles")
    )
