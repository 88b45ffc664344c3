"""Compare the skew-handling utilities with their plain equivalents and check their query plans."""

import random
import re
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    count,
    desc,
    lead,
    lit,
    nullif,
    rank,
    spark_partition_id,
    when,
)

from tests.support import (
    assert_same_table,
    create_bronze_layer,
    get_executed_plan,
    collect_tuples,
)
from tillwatch.operators import pricing
from tillwatch.plans.publishing import Database
from tillwatch.queries.registry import QUERIES
from tillwatch.scale import components
from tillwatch.scale.copies import collapse_duplicates, expand_duplicates
from tillwatch.scale.joins import find_hot_keys, join_lookup
from tillwatch.scale.lineage import materialize, release_materialized
from tillwatch.scale.windows import add_rank_counts, add_bucketed_window_columns
from tillwatch.session import run_concurrently, get_shared_folder
from tillwatch.sources.tables import read_bronze


@pytest.fixture
def shuffled(configure):
    """Force shuffle joins and disable AQE coalescing to keep all eight shuffle partitions."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def largest_task_share(df):
    partition_sizes = [
        size for _, size in collect_tuples(df.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


def create_skewed_df(spark, num_rows, hot_key=0):
    """Create a DataFrame in which half of the rows share the same key."""
    return spark.range(num_rows, numPartitions=16).withColumn(
        "key", when(col("id") % 2 == 0, hot_key).otherwise(col("id") % 1000)
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_join_lookup_distributes_hot_key_across_partitions(spark, shuffled, hot_key):
    df = create_skewed_df(spark, 200_000, hot_key)
    lookup_df = df.groupBy("key").count()
    assert len(find_hot_keys(df, ["key"])) == 1
    assert largest_task_share(df.join(lookup_df, "key", "left").checkpoint()) > 0.5
    assert largest_task_share(join_lookup(df, lookup_df, ["key"]).checkpoint()) < 0.2


def test_many_frequent_keys_do_not_inflate_lookup_table(spark, as_if_large):
    uniform_df = spark.range(10_000).select((col("id") % 100).alias("key"))
    assert find_hot_keys(uniform_df, ["key"]) == {}
    assert sum(find_hot_keys(create_skewed_df(spark, 10_000), ["key"]).values()) == 32


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_when_key_types_differ(spark, as_if_large, how):
    df = create_skewed_df(spark, 3000).unionByName(
        create_skewed_df(spark, 20, hot_key=None)
    )
    lookup_df = spark.range(0, 1000, 3).select(
        col("id").cast("int").alias("key"), lit("found")
    )
    assert_same_table(
        join_lookup(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_collated_hot_key_matches_case_insensitively(spark, as_if_large):
    def create_collated_df(value, num_rows):
        return spark.range(num_rows).withColumn(
            "key", collate(lit(value), "UNICODE_CI_AI")
        )

    df = materialize(create_collated_df("PERU", 100))
    lookup_df = materialize(create_collated_df("peru", 1).drop("id"))
    assert join_lookup(df, lookup_df, ["key"], "inner").count() == 100


@pytest.mark.parametrize("null_safe", [False, True])
def test_collated_hot_key_is_distributed_across_partitions(
    spark, shuffled, as_if_large, null_safe
):
    def create_collated_df(values, num_rows):
        key = collate(lit(values)[col("id") % len(values)], "UNICODE_CI_AI")
        return materialize(spark.range(num_rows).withColumn("key", key))

    df = create_collated_df(
        ["Peru"] * 150 + ["PERU"] * 20 + ["Perú", "Chile", "Cuba"] + [None] * 27, 4000
    )
    lookup_df = create_collated_df(["peru", "CHILE", None], 3).withColumnRenamed(
        "id", "found"
    )
    joined_df = join_lookup(df, lookup_df, ["key"], null_safe=null_safe).checkpoint()
    null_or_unmatched_counts = {2: 540, None: 20} if null_safe else {None: 560}
    assert dict(collect_tuples(joined_df.groupBy("found").count())) == {
        0: 3420,
        1: 20,
        **null_or_unmatched_counts,
    }
    assert largest_task_share(joined_df) < 0.3


def test_join_lookup_rejects_join_types_that_expose_replicated_rows(spark):
    with pytest.raises(ValueError):
        join_lookup(spark.range(1), spark.range(1), ["id"], "full")


def test_bucketed_window_matches_plain_window(spark, shuffled):
    df = create_skewed_df(spark, 5000, hot_key=None).withColumn(
        "amount", col("id") % 7 - 3
    )
    window = Window.partitionBy("key").orderBy("id")
    expected = df.select(
        "*",
        F.sum("amount").over(window).alias("so_far"),
        F.sum("amount").over(Window.partitionBy("key")).alias("in_all"),
        lead("id").over(window).alias("next_id"),
    )
    actual = add_bucketed_window_columns(
        df,
        ["key"],
        ["id"],
        running={"so_far": col("amount")},
        overall={"in_all": col("amount")},
        following={"next_id": "id"},
    )
    assert_same_table(actual, expected)


def test_rank_counts_are_exact_and_ties_do_not_skew_partitions(
    spark, shuffled, as_if_large
):
    amount = nullif(col("key") * 7 - 2000, lit(-1993)).cast("decimal(38,2)")
    country = when(col("id") % 11 == 0, "small")
    df = create_skewed_df(spark, 20_000).select(
        "id", country.alias("country"), amount.alias("amount")
    )
    country_window = Window.partitionBy("country")
    expected = df.select(
        "*",
        count("*").over(country_window).alias("peers"),
        (rank().over(country_window.orderBy(desc("amount"))) - 1)
        .cast("long")
        .alias("peers_above"),
        (rank().over(country_window.orderBy("amount")) - 1)
        .cast("long")
        .alias("peers_below"),
    )
    actual = add_rank_counts(df, "country", "amount")
    assert_same_table(actual, expected)
    assert largest_task_share(actual) < 0.3


def test_ranking_view_distributes_zero_leakage_customers_across_partitions(
    spark, store, shuffled
):
    zero_leakage_order = dict(subtotal_usd=5, discount_pct=0, total_usd=5)
    bronze = create_bronze_layer(
        spark,
        orders=[dict(zero_leakage_order, customer_id=i) for i in range(2000)],
        customers=[dict(customer_id=i, country="Peru") for i in range(2000)],
    )
    database = Database(store, "tied")
    database.publish(bronze)
    assert largest_task_share(database.read("gold_customer_leakage_ranked")) < 0.25


def test_salted_join_reads_only_one_extra_column(spark, shop_dir, as_if_large):
    orders_df = read_bronze(spark, shop_dir).orders
    salted_df = join_lookup(
        orders_df, spark.range(10**9).toDF("customer_id"), ["customer_id"], "inner"
    )
    plan = salted_df.select("total_usd")._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan
    assert "struct<order_id:bigint,customer_id:bigint,total_usd:decimal(10,2)>" in plan


def test_clipping_reads_only_unconverged_products_after_first_iteration(
    spark, monkeypatch
):
    converged = [(product_id, price) for product_id in range(1, 50) for price in (5, 6)]
    unconverged = [(0, price) for price in [1] * 100 + [10, 1000]]
    order_items = [
        dict(product_id=product_id, unit_price_usd=price)
        for product_id, price in converged + unconverged
    ]
    row_counts = []
    original_price_moments = pricing._price_moments

    def spy_price_moments(prices, deviations):
        row_counts.append(spark.read.parquet(*prices.inputFiles()).count())
        return original_price_moments(prices, deviations)

    monkeypatch.setattr(pricing, "_price_moments", spy_price_moments)
    pricing.clip_price_outliers(
        create_bronze_layer(spark, order_items=order_items).order_items
    )
    assert row_counts == [101, 2, 1]


def test_expand_duplicates_restores_original_rows_across_partitions(spark):
    df = create_skewed_df(spark, 20_001, hot_key=None).drop("id")
    expanded_df = expand_duplicates(collapse_duplicates(df), chunk_rows=100)
    assert_same_table(expanded_df, df)
    assert largest_task_share(expanded_df) < 0.25


def test_connected_components_match_reference_in_few_iterations(spark, monkeypatch):
    rng = random.Random(0)
    chain = rng.sample(range(-300, 300), 600)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 2000)),
        *((rng.randrange(3000, 3500), rng.randrange(3000, 3500)) for _ in range(300)),
        (9000, 9000),
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))

    calls = []
    original_step = components._pull_together
    monkeypatch.setattr(
        components,
        "_pull_together",
        lambda *args, **kwargs: calls.append(1) or original_step(*args, **kwargs),
    )
    actual = components.connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    expected = [
        (node, min(members))
        for node, members in component_by_node.items()
        if len(members) > 1
    ]
    assert Counter(collect_tuples(actual)) == Counter(expected)
    assert len(calls) <= 14


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark) in uri
        for uri in materialize(spark.range(3)).inputFiles()
    )


def test_only_materialized_dataframes_can_be_released(spark, shop_dir):
    materialized_df = materialize(spark.range(3))
    files = [Path(urlparse(uri).path) for uri in materialized_df.inputFiles()]
    release_materialized(materialized_df)
    assert files and not any(file.exists() for file in files)
    with pytest.raises(KeyError):
        release_materialized(read_bronze(spark, shop_dir).orders)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]


def test_range_predicates_are_pushed_down_to_scan(spark, shop_dir):
    plan = get_executed_plan(QUERIES["out_of_range_discounts"].run(spark, shop_dir))
    assert "PushedFilters: [Or(LessThan(discount_pct" in plan
    assert "Exchange" not in plan


def test_orders_are_column_pruned_and_partially_aggregated_before_shuffle(
    spark, shop_dir, shuffled
):
    plan = get_executed_plan(QUERIES["gold_customer_risk_profile"].run(spark, shop_dir))
    plan_above_scan, _, scan_details = plan.rpartition("FileScan parquet [")
    assert re.findall(r"(\w+)#", scan_details.partition("]")[0]) == [
        "customer_id",
        "discount_pct",
        "subtotal_usd",
        "total_usd",
    ]
    assert "partial_sum" in plan_above_scan.rpartition("Exchange")[2]


@pytest.mark.parametrize(
    "name", ["risk_distribution_by_country", "leakage_percentile_range"]
)
def test_count_reports_scan_orders_and_customers_once(spark, shop_dir, name):
    df = QUERIES[name].run(spark, shop_dir)
    df.collect()
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    assert plan.partition("== Initial Plan ==")[0].count("Scan parquet") == 2


@pytest.mark.parametrize(
    "name", ["top_leaking_products_by_category", "audit_sample_by_status"]
)
def test_top_n_per_group_limit_is_applied_before_shuffle(spark, shop_dir, name):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_executed_plan(QUERIES[name].run(spark, shop_dir)),
    )
