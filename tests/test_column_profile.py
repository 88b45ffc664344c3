"""Tests for column profiling: null, blank and duplicate values, and memory usage."""

from pyspark.sql.functions import col

from tests.support import create_bronze_layer, collect_tuples
from tillwatch.operators.quality import profile_columns
from tillwatch.schemas import ORDER_ITEMS, ORDERS


def test_profiles_each_column_independently_in_schema_order(spark):
    sources = [
        None,
        "",
        " ",
        " ",
        "\t",
        "caf\u00e9",
        "cafe\u0301",
        "Caf\u00e9",
        "caf\u00e9 ",
    ]
    orders = [dict(order_id=2**63 - 1, source=source, device="") for source in sources]
    orders += [
        dict(
            order_id=2**63 - 2,
            customer_id=2**63 - 2,
            order_time=order_time,
            total_usd="0.10",
        )
        for order_time in (
            "2024-03-10 02:30:00",
            "2024-03-10 03:30:00",
            "2024-03-10 03:30:00.000001",
        )
    ]
    profile = collect_tuples(
        profile_columns(create_bronze_layer(spark, orders=orders).orders, "orders")
    )
    assert [row[:2] for row in profile] == [("orders", name) for name in ORDERS.columns]
    column_stats = {row[1]: row[2:] for row in profile}
    assert column_stats["order_id"] == (12, 0, 0, 2)
    assert column_stats["customer_id"] == column_stats["total_usd"] == (12, 9, 0, 1)
    assert column_stats["order_time"] == (12, 9, 0, 3)
    assert column_stats["source"] == (12, 4, 3, 7)
    assert column_stats["device"] == (12, 3, 9, 1)
    assert column_stats["country"] == column_stats["subtotal_usd"] == (12, 12, 0, 0)


def test_empty_table_returns_zero_counts_for_each_column(spark):
    profile_df = profile_columns(create_bronze_layer(spark).order_items, "items")
    assert collect_tuples(profile_df) == [
        ("items", name, 0, 0, 0, 0) for name in ORDER_ITEMS.columns
    ]


def test_aggregation_state_per_distinct_value_is_independent_of_column_count(spark):
    def iter_agg_state_widths(plan):
        if (
            plan.nodeName().endswith("Aggregate")
            and plan.groupingExpressions().nonEmpty()
        ):
            yield plan.groupingExpressions().size() + plan.aggregateBufferAttributes().size()
        for n in range(plan.children().size()):
            yield from iter_agg_state_widths(plan.children().apply(n))

    def get_max_state_width(num_columns):
        df = spark.range(9).select(
            *((col("id") + n).alias(f"c{n}") for n in range(num_columns))
        )
        return max(
            iter_agg_state_widths(
                profile_columns(df, "wide")._jdf.queryExecution().sparkPlan()
            )
        )

    # Each entry holds three fields: the column index, the value and its count.
    assert (
        get_max_state_width(num_columns=20) == get_max_state_width(num_columns=2) == 3
    )
