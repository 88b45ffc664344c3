"""Tests for sampling, sketches and price clipping against exact brute-force results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from math import sqrt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2, pmod, when, xxhash64

from tests.support import (
    assert_same_table,
    create_bronze_layer,
    run_duckdb_query,
    to_cents,
    collect_tuples,
)
from tillwatch.operators import pricing, sampling, sketches
from tillwatch.operators.silver import audit_orders
from tillwatch.queries import estimates, products, sql
from tillwatch.sources.tables import read_bronze


def group_values_by_key(rows):
    """Group the values of the last column, using the preceding columns as the key."""
    groups = defaultdict(list)
    for *key, value in rows:
        groups[tuple(key)].append(value)
    return groups


def reference_sigma_clip(prices):
    remaining, passes = [Fraction(price) for price in prices], 0
    while True:
        mean = sum(remaining) / len(remaining)
        variance = sum((price - mean) ** 2 for price in remaining) / len(remaining)
        inliers = [price for price in remaining if (price - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(remaining):
            price_stats = map(to_cents, (mean, min(remaining), max(remaining)))
            return (len(prices), passes, len(prices) - len(remaining), *price_stats)
        remaining, passes = inliers, passes + 1


def assert_clipped(result, sales):
    expected = [
        (*key, *reference_sigma_clip(prices))
        for key, prices in group_values_by_key(sales).items()
    ]
    assert sorted(collect_tuples(result)) == sorted(expected)


def test_price_clipping_on_full_dataset(spark, any_dir):
    sales = run_duckdb_query(
        any_dir,
        "SELECT product_id, unit_price_usd FROM bronze_order_items"
        " WHERE product_id IS NOT NULL AND unit_price_usd > 0",
    )
    assert_clipped(
        products.unit_price_outlier_clipping(spark, any_dir), collect_tuples(sales)
    )


def test_price_clipping_at_three_sigma_boundary_and_over_multiple_passes(spark):
    rng, weights = random.Random(0), [1, 15, 2, 1]
    price_lists = [
        ["0.01"] * 9 + ["99999999.99"],
        ["0.01"] * 10 + ["99999999.99"],
        ["99999999.98"] * 9 + ["99999999.99"],
        ["99999999.99"] * 10 + ["99999999.98"],
        ["1.00"] * 40 + [f"{10**power}.00" for power in range(1, 7)],
        ["5.00"],
        *(
            rng.choices(["0.01", "0.02", "0.03", "0.05"], weights, k=20)
            for _ in range(200)
        ),
    ]
    assert [reference_sigma_clip(prices)[1] for prices in price_lists[:6]] == [
        0,
        1,
        0,
        1,
        6,
        0,
    ]
    sales = [
        (product_id, price)
        for product_id, prices in enumerate(price_lists)
        for price in prices
    ]
    items = [
        dict(product_id=product_id, unit_price_usd=price) for product_id, price in sales
    ]
    items_df = create_bronze_layer(spark, order_items=items).order_items
    assert_clipped(pricing.clip_price_outliers(items_df), sales)


def test_stratified_sample_is_complete_unbiased_and_deterministic(spark, any_dir):
    population_sql = f"""
        SELECT DISTINCT source, {sql.DISCOUNT_STATUS}, order_id FROM bronze_orders ORDER BY order_id
    """
    strata = group_values_by_key(
        collect_tuples(run_duckdb_query(any_dir, population_sql))
    )
    sample = estimates.audit_sample_by_status(spark, any_dir).toArrow()
    draws = group_values_by_key(
        (source, status, rest) for source, status, *rest in collect_tuples(sample)
    )

    assert draws.keys() == strata.keys()
    relative_ranks = []
    for stratum, ids in strata.items():
        draw_numbers, sampled_ids, stratum_sizes = zip(*sorted(draws[stratum]))
        assert draw_numbers == tuple(range(1, min(20, len(ids)) + 1))
        assert len(set(sampled_ids)) == len(sampled_ids) and set(stratum_sizes) == {
            len(ids)
        }
        relative_ranks += [
            (ids.index(order_id) + 0.5) / len(ids) for order_id in sampled_ids
        ]
    assert abs(sum(relative_ranks) / len(relative_ranks) - 0.5) <= 1.5 / sqrt(
        len(relative_ranks)
    )

    orders_df = read_bronze(spark, any_dir).orders
    shuffled_df = audit_orders(orders_df.unionByName(orders_df).repartition(5))
    assert_same_table(sampling.draw_stratified_sample(shuffled_df), sample)


def test_monetary_unit_sample_selects_order_whose_running_total_reaches_selection_point(
    spark,
):
    totals = ["4999.99", "0.01", "9999.99", "25000.00", "-5.00", None]
    orders = [
        dict(order_id=order_id, total_usd=total)
        for order_id, total in enumerate(totals)
    ]
    sample_df = sampling.draw_monetary_unit_sample(
        create_bronze_layer(spark, orders=orders * 2).orders
    )
    assert sorted(collect_tuples(sample_df, "order_id", "hits")) == [(1, 1), (3, 3)]


def assert_quantiles(result, leakages):
    leakages_by_source = group_values_by_key(leakages)
    rows = collect_tuples(result)
    assert len(rows) == len(leakages_by_source)
    for source, count, *quantiles in rows:
        values = sorted(leakages_by_source[source,])
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            lower_rank = bisect_left(values, value)
            upper_rank = bisect_right(values, value)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (probability + 0.001) * count
                and upper_rank >= (probability - 0.001) * count
            )


def test_quantiles_on_full_dataset(spark, any_dir):
    leakage_sql = f"SELECT source, {sql.LEAKAGE} AS leakage FROM bronze_orders WHERE leakage > 0.01"
    result = estimates.approx_leakage_quantiles(spark, any_dir)
    assert_quantiles(result, collect_tuples(run_duckdb_query(any_dir, leakage_sql)))


def test_quantiles_when_input_exceeds_sketch_capacity(spark):
    leakage = pmod(xxhash64("id"), lit(10**15)) * lit(Decimal("0.000001")) + 1
    orders_df = spark.range(200_000).select(
        lit("email").alias("source"), leakage.alias("discount_diff_usd")
    )
    assert_quantiles(
        sketches.estimate_leakage_quantiles(orders_df), collect_tuples(orders_df)
    )


def test_affected_customers_on_full_dataset(spark, any_dir, store):
    expected_sql = f"""
        SELECT
            ['month_source', 'month', 'source', 'all'][grouping(order_month, source) + 1] AS grain,
            order_month, source, count(*) AS flagged_orders,
            count(DISTINCT customer_id) AS affected_customers
        FROM (SELECT *, {sql.ORDER_MONTH} AS order_month FROM bronze_orders WHERE {sql.IS_FLAGGED})
        WHERE customer_id IS NOT NULL AND order_time IS NOT NULL
        GROUP BY CUBE (order_month, source)
    """
    result = estimates.approx_affected_customers(spark, any_dir, store.path)
    assert_same_table(result, run_duckdb_query(any_dir, expected_sql))
    store.refresh()
    assert_same_table(
        sketches.affected_customers(store.read(estimates.CUSTOMER_SKETCHES)), result
    )


def test_high_cardinality_customer_estimates_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    orders_df = spark.range(300_000).select(
        col("id").alias("customer_id"),
        lit("2024-01-01").cast("timestamp_ntz").alias("order_time"),
        when(col("id") < 20_000, "small").alias("source"),
        lit("Invalid_Discount").alias("discount_status"),
    )
    baseline, with_duplicates = (
        sketches.affected_customers(
            sketches.build_affected_customer_sketches(df)
        ).toArrow()
        for df in (
            orders_df.coalesce(1),
            orders_df.unionByName(orders_df).repartition(5),
        )
    )
    for exact_count, estimate in collect_tuples(
        baseline, "flagged_orders", "affected_customers"
    ):
        assert estimate == pytest.approx(exact_count, rel=0.05)
    assert_same_table(
        baseline.drop_columns("flagged_orders"),
        with_duplicates.drop_columns("flagged_orders"),
    )


def assert_frequent_items(result, product_ids):
    exact_counts = Counter(product for (product,) in product_ids)
    rows = collect_tuples(result)
    total_count = exact_counts.total()
    returned_ids = {product for product, _, _ in rows}
    assert len(returned_ids) == len(rows) > 0
    assert {
        product for product, count in exact_counts.items() if count * 200 >= total_count
    } <= returned_ids
    for product, estimate, all_mismatches in rows:
        assert (
            all_mismatches == total_count
            and exact_counts[product] >= 0.004 * total_count
        )
        assert abs(estimate - exact_counts[product]) <= 0.001 * total_count


def test_frequent_products_on_full_dataset(spark, any_dir):
    mispriced_sql = (
        f"SELECT product_id FROM bronze_order_items WHERE {sql.IS_MISPRICED}"
    )
    mispriced_ids = run_duckdb_query(
        any_dir, f"{mispriced_sql} AND product_id IS NOT NULL"
    )
    assert_frequent_items(
        estimates.approx_frequent_mismatch_products(spark, any_dir),
        collect_tuples(mispriced_ids),
    )


def test_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    frequent_id = when(bucket < 300, -1).when(bucket < 305, -2).when(bucket < 308, -3)
    product_id = frequent_id.otherwise(col("id"))
    items_df = spark.range(400_000).select(product_id.alias("product_id"))
    mispriced_df = items_df.withColumn("price_status", lit("Price Mismatch"))
    assert_frequent_items(
        sketches.find_frequent_mismatch_products(mispriced_df), collect_tuples(items_df)
    )


def assert_percentiles(result):
    rows = collect_tuples(
        result, "country", "total_leakage", "leakage_percentile", "risk_category"
    )
    null_sentinel = Decimal("-Infinity")
    keyed_rows = (
        (row[0], (null_sentinel if row[1] is None else row[1], *row[2:]))
        for row in rows
    )
    for customers in group_values_by_key(keyed_rows).values():
        leakages, percentiles, _ = zip(*sorted(customers))
        assert list(percentiles) == sorted(percentiles, reverse=True)
        for leakage, estimate, risk_category in customers:
            higher_count = len(leakages) - bisect_right(leakages, leakage)
            assert abs(estimate - 100 * higher_count / max(len(leakages) - 1, 1)) <= 0.5
            assert 0 <= estimate <= 100
            assert risk_category == (
                "High" if estimate >= 90 else "Medium" if estimate >= 70 else "Low"
            )


def test_percentiles_on_full_dataset(spark, any_dir):
    result = estimates.approx_customer_leakage_percentile(spark, any_dir).toArrow()
    expected_sql = f"""
        SELECT customer_id, country, total_dis_leakage AS total_leakage FROM {sql.risk_profiles()}
    """
    assert_same_table(result.select(range(3)), run_duckdb_query(any_dir, expected_sql))
    assert_percentiles(result)


def test_percentiles_across_country_sizes(spark):
    noise = F.hash("id") % 100_000
    customers_df = spark.range(1, 2**16).select(
        col("id").alias("customer_id"),
        floor(log2("id") * 2).cast("string").alias("country"),
        when(noise % 3 == 0, 0).when(noise % 50 != 0, noise).alias("total_leakage"),
    )
    assert_percentiles(sketches.estimate_leakage_percentiles(customers_df))
