"""Tests for gold tables and reports on small inputs with hand-computed expected results."""

from datetime import date
from decimal import Decimal

from tests.support import create_bronze_layer, collect_formatted
from tillwatch.operators import gold, reports
from tillwatch.plans.layers import Layers


def make_order_item(product_id, price, quantity, line_total):
    amounts = dict(unit_price_usd=price, quantity=quantity, line_total_usd=line_total)
    return dict(amounts, product_id=product_id)


def make_orders_with_leakage(amount, order_count=1, **columns):
    """Build orders with total leakage ``amount``. Fractional cents come from a discount on $1."""
    if amount is None:
        return [dict(order_id=0, **columns)]
    rounded_amount = Decimal(amount).quantize(Decimal("0.01"), "ROUND_CEILING")
    leakage_order = dict(
        subtotal_usd=1,
        discount_pct=(rounded_amount - Decimal(amount)) * 100,
        total_usd=1 - rounded_amount,
    )
    valid_order = dict(subtotal_usd=1, discount_pct=0, total_usd=1)
    return [
        dict(order, order_id=0, **columns)
        for order in [leakage_order, *[valid_order] * (order_count - 1)]
    ]


def create_single_country_layers(spark, leakages, order_counts=None):
    orders = [
        order
        for i, amount in enumerate(leakages)
        for order in make_orders_with_leakage(
            amount, order_counts[i] if order_counts else 1, customer_id=i
        )
    ]
    customers = [dict(customer_id=i, country="Peru") for i in range(len(leakages))]
    return Layers(create_bronze_layer(spark, orders=orders, customers=customers))


def collect_by_customer(df, *columns):
    return collect_formatted(df.orderBy("customer_id"), *columns)


def test_leakage_pct_uses_realized_revenue_for_summary_and_expected_revenue_for_products(
    spark,
):
    bronze = create_bronze_layer(
        spark, order_items=[make_order_item(1, 50, 2, 80)], products=[{"product_id": 1}]
    )
    layers = Layers(bronze)
    assert collect_formatted(
        layers.gold_revenue_leakage_summary, "revenue_leakage_pct"
    ) == [("25.00",)]
    assert collect_formatted(
        layers.gold_product_revenue_leakage, "revenue_leakage_pct"
    ) == [("20.00",)]


def test_item_with_null_quantity_counts_toward_realized_revenue(spark):
    bronze = create_bronze_layer(
        spark,
        order_items=[
            make_order_item(1, 10, 3, "29.99"),
            make_order_item(1, 10, None, 30),
        ],
    )
    summary_df = Layers(
        bronze, analysis_date=date(2025, 6, 1)
    ).gold_revenue_leakage_summary
    assert collect_formatted(summary_df) == [
        (date(2025, 6, 1), "30.00", "59.99", "-29.99", "-49.99")
    ]


def test_summary_date_defaults_to_today_and_pct_is_null_for_zero_revenue(spark):
    summary_df = Layers(
        create_bronze_layer(spark, order_items=[make_order_item(1, 10, 1, 0)])
    ).gold_revenue_leakage_summary
    [(analysis_date, leakage_pct)] = collect_formatted(
        summary_df, "analysis_date", "revenue_leakage_pct"
    )
    assert abs((analysis_date - date.today()).days) <= 1
    assert leakage_pct is None


def test_catalog_join_fans_out_on_duplicates_and_drops_unmatched_items(spark):
    products = [dict(product_id=1, name="Lamp", cost_usd=cost) for cost in (4, 6, None)]
    items = [
        make_order_item(1, 10, 2, 20),
        make_order_item(2, 30, 1, 30),
        make_order_item(None, 5, 1, 5),
    ]
    layers = Layers(create_bronze_layer(spark, order_items=items, products=products))
    margins_df = layers.gold_margin_performance
    assert collect_formatted(margins_df) == [
        (1, "Lamp", None, 6, "60.00", "20.00", "40.00", "66.67")
    ]
    assert collect_formatted(
        reports.reconcile_revenue(margins_df, layers.product_totals)
    ) == [("60.00", "55.00")]


def test_abuse_flag_uses_unrounded_values(spark):
    orders = [
        *(dict(source="at 40", discount_pct=pct) for pct in (40, 40, None)),
        *(dict(source="over 40", discount_pct=pct) for pct in (40, 40, "40.01")),
        *make_orders_with_leakage("1000", source="at 1000"),
        *make_orders_with_leakage("1000.004", source="over 1000"),
        dict(source=None),
    ]
    abuse_df = Layers(
        create_bronze_layer(spark, orders=orders)
    ).gold_discount_abuse_analysis.orderBy("source")
    assert collect_formatted(abuse_df.drop("total_discount_value_usd")) == [
        (None, 1, None, None, "No"),
        ("at 1000", 1, "0.00", "1000.00", "No"),
        ("at 40", 3, "40.00", None, "No"),
        ("over 1000", 1, "0.60", "1000.00", "Yes"),
        ("over 40", 3, "40.00", None, "Yes"),
    ]


def test_risk_categories_at_threshold_boundaries(spark):
    layers = create_single_country_layers(
        spark, ["500.01", "500.01", "500", "100", "99.996"], [6, 5, 6, 1, 1]
    )
    assert collect_by_customer(
        layers.gold_customer_risk_profile, "total_dis_leakage", "risk_category"
    ) == [
        ("500.01", "High"),
        ("500.01", "Low"),
        ("500.00", "Medium"),
        ("100.00", "Medium"),
        ("100.00", "Low"),
    ]


def test_smallest_leakage_is_high_risk_unless_worst_is_high(spark):
    customers_df = create_single_country_layers(
        spark, range(1000, -1, -100)
    ).customer_leakage
    categories = ["Low"] * 7 + ["Medium"] * 2 + ["High"] * 2
    for worst_is_high, expected in ((False, categories), (True, categories[::-1])):
        ranking_df = gold.build_leakage_ranking(
            customers_df, worst_is_high=worst_is_high
        )
        actual = collect_by_customer(
            ranking_df, "leakage_rank_in_country", "risk_category"
        )
        assert actual == list(enumerate(expected, 1))


def test_ranking_ties_on_rounded_leakage_and_sorts_nulls_last(spark):
    ranking_df = create_single_country_layers(
        spark, ["5.004", "5.001", "-1", None]
    ).gold_customer_leakage_ranked
    actual = collect_by_customer(
        ranking_df, "leakage_rank_in_country", "leakage_percentile"
    )
    assert actual == [(1, 0.0), (1, 0.0), (3, 66.67), (4, 100.0)]


def test_only_customer_in_country_is_low_risk(spark):
    ranking_df = create_single_country_layers(
        spark, ["900"]
    ).gold_customer_leakage_ranked
    assert collect_formatted(ranking_df, "leakage_percentile", "risk_category") == [
        (0.0, "Low")
    ]


def test_profit_ties_are_broken_by_lowest_product_id(spark):
    ids = range(11, 0, -1)
    bronze = create_bronze_layer(
        spark,
        order_items=[make_order_item(product_id, 10, 1, 10) for product_id in ids],
        products=[
            dict(product_id=product_id, name=str(product_id), cost_usd=4)
            for product_id in ids
        ],
    )
    top_products_df = reports.top_profit_products(
        Layers(bronze).gold_margin_performance
    )
    assert collect_formatted(top_products_df) == [
        (str(product_id), "6.00") for product_id in range(1, 11)
    ]


def test_collation_ignores_case_and_accents_in_groups_and_rankings(spark):
    spellings = ["Perú", "PERU", "peru"]
    bronze = create_bronze_layer(
        spark,
        orders=[
            make_orders_with_leakage(n, customer_id=n, source=text)[0]
            for n, text in enumerate(spellings)
        ],
        customers=[
            dict(customer_id=n, country=text) for n, text in enumerate(spellings)
        ],
    )
    cases = ((bronze, [1, 1, 1], [1, 1, 1]), (bronze.collated(), [3], [3, 2, 1]))
    for tables, expected_counts, expected_ranks in cases:
        layers = Layers(tables)
        assert [
            row.total_orders for row in layers.gold_discount_abuse_analysis.collect()
        ] == expected_counts
        ranking = layers.gold_customer_leakage_ranked.orderBy("customer_id").collect()
        assert [row.leakage_rank_in_country for row in ranking] == expected_ranks
