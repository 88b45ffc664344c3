"""Evaluate the models against simple baselines on holdout data and check for target leakage."""

import random
from datetime import timedelta
from statistics import median_low

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.support import (
    assert_same_table,
    create_bronze_layer,
    run_duckdb_query,
    get_sample_data_dir,
    collect_tuples,
    write_tables,
)
from tillwatch.models import anomalies, costs, effects, forecast, segments
from tillwatch.models.flagging import FlagModel
from tillwatch.operators.channels import compute_daily_under_billing
from tillwatch.operators.silver import audit_orders
from tillwatch.queries import models, sql
from tillwatch.sources.tables import read_bronze

CUTOFF = models.BACKTEST_CUTOFF


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sized_dir(request):
    return get_sample_data_dir(request.param)


def area_under_curve(labels, scores):
    positives = labels.sum()
    rank_sum = scores.rank()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_flag_model_beats_per_source_flag_rate_baseline(spark, sized_dir):
    scored = models.predict_flagged_orders(spark, sized_dir).toArrow().to_pandas()
    baseline = run_duckdb_query(
        sized_dir,
        f"""
        SELECT flagged, coalesce(avg(past) OVER (PARTITION BY source), avg(past) OVER ()) AS score
        FROM (
            SELECT *, {sql.IS_FLAGGED} AS flagged,
                if(order_time < '{CUTOFF}', flagged::INT, NULL) AS past
            FROM bronze_orders
        )
        QUALIFY order_time >= '{CUTOFF}'
        """,
    ).to_pandas()
    assert area_under_curve(scored.flagged, scored.score) > 0.05 + area_under_curve(
        baseline.flagged, baseline.score
    )
    brier_scores = [
        ((pdf.score - pdf.flagged) ** 2).mean() for pdf in (scored, baseline)
    ]
    assert brier_scores[0] < brier_scores[1]


def test_saved_flag_model_scores_every_row_without_total_usd(spark, odd_dir, tmp_path):
    scored = models.predict_flagged_orders(
        spark, odd_dir, model_dir=str(tmp_path)
    ).toArrow()
    expected_sql = f"""
        SELECT order_id, order_time, {sql.IS_FLAGGED} AS flagged FROM bronze_orders
        WHERE order_time >= '{CUTOFF}'
    """
    assert_same_table(
        scored.drop_columns("score"), run_duckdb_query(odd_dir, expected_sql)
    )
    assert all(0 <= score <= 1 for (score,) in collect_tuples(scored, "score"))

    holdout_df = read_bronze(spark, odd_dir).orders.where(f"order_time >= '{CUTOFF}'")
    rescored_df = FlagModel.load(spark, str(tmp_path)).score(
        holdout_df.drop("total_usd")
    )
    compare_cols = ["order_id", "score"]
    assert_same_table(rescored_df.select(compare_cols), scored.select(compare_cols))


def test_retraining_replaces_saved_model_atomically(
    spark, odd_dir, tmp_path, stop_at_commit
):
    orders_df = audit_orders(read_bronze(spark, odd_dir).orders)
    path = str(tmp_path)
    old_model = FlagModel.train(orders_df.where("customer_id = 1"))
    new_model = FlagModel.train(orders_df)

    def get_fingerprint(model):
        return model.weights.intercept, model.customers.count()

    old_model.save(path)
    with stop_at_commit(took_effect=False):
        new_model.save(path)
    assert get_fingerprint(FlagModel.load(spark, path)) == get_fingerprint(old_model)
    new_model.save(path)
    assert (
        get_fingerprint(FlagModel.load(spark, path))
        == get_fingerprint(new_model)
        != get_fingerprint(old_model)
    )


def test_forecast_error_is_comparable_to_trailing_mean_baseline(spark, sized_dir):
    result = models.forecast_daily_leakage(spark, sized_dir).toArrow().to_pandas()
    trailing_means = run_duckdb_query(
        sized_dir,
        f"""
        SELECT source, count(*) / 56 AS orders, sum({sql.LEAKAGE}) / 56 AS usd FROM bronze_orders
        WHERE {sql.LEAKAGE} > 0.01 AND DATE '{CUTOFF}' - order_time::DATE BETWEEN 1 AND 56
        GROUP BY ALL
        """,
    ).to_pandas()
    joined = result.merge(trailing_means, on="source", how="left")
    for metric in ("orders", "usd"):
        actual = joined[f"actual_{metric}"].astype(float)
        predicted = joined[f"forecast_{metric}"]
        baseline = joined[metric].fillna(0)
        assert ((predicted - actual) ** 2).sum() <= 1.2 * (
            (baseline - actual) ** 2
        ).sum()
        assert 0.5 <= predicted.sum() / baseline.sum() <= 2


def test_forecast_covers_every_known_channel_without_lookahead(spark, any_dir):
    result = models.forecast_daily_leakage(spark, any_dir).toArrow()
    actuals_sql = f"""
        SELECT known.source, DATE '{CUTOFF}' + days::INT AS forecast_date,
            count(order_id) AS actual_orders, {sql.total(sql.LEAKAGE)} AS actual_usd
        FROM (
            SELECT source, unnest(range(28)) AS days
            FROM (SELECT DISTINCT source FROM bronze_orders WHERE order_time < '{CUTOFF}')
        ) AS known
        LEFT JOIN bronze_orders AS placed ON known.source IS NOT DISTINCT FROM placed.source
            AND order_time::DATE = DATE '{CUTOFF}' + days::INT AND {sql.LEAKAGE} > 0.01
        GROUP BY ALL
    """
    assert_same_table(result.select(range(4)), run_duckdb_query(any_dir, actuals_sql))
    predicted = np.array(
        collect_tuples(result, "forecast_orders", "forecast_usd"), dtype=float
    )
    assert np.isfinite(predicted).all() and (predicted >= 0).all()

    history_df = audit_orders(
        read_bronze(spark, any_dir).orders.where(f"order_time < '{CUTOFF}'")
    )
    history_forecast_df = forecast.forecast_under_billing(
        compute_daily_under_billing(history_df), CUTOFF
    )
    assert_same_table(history_forecast_df, result.select(history_forecast_df.columns))


def test_forecast_captures_weekly_seasonality(spark):
    def get_order_count(day):
        return 30 if day.weekday() == 5 else 3

    days = [CUTOFF - timedelta(days=offset) for offset in range(1, 113)]
    under_billed_order = dict(subtotal_usd=10, discount_pct=0, total_usd=8)
    orders = [
        dict(under_billed_order, order_time=str(day))
        for day in days
        for _ in range(get_order_count(day))
    ]
    daily_df = compute_daily_under_billing(
        audit_orders(create_bronze_layer(spark, orders=orders).orders)
    )
    for _, day, forecast_orders, forecast_usd in collect_tuples(
        forecast.forecast_under_billing(daily_df, CUTOFF)
    ):
        assert forecast_orders == pytest.approx(get_order_count(day), rel=0.25)
        assert forecast_usd == pytest.approx(2 * forecast_orders)


def test_segments_are_compact_and_beat_equal_frequency_bins(spark, any_dir):
    result = models.customer_discount_segments(spark, any_dir).toArrow().to_pandas()
    result = result.sort_values(["total_orders", "customer_id"], ignore_index=True)
    expected_sql = f"""
        SELECT customer_id, count(*) AS total_orders, avg(discount_pct) AS avg_discount_pct,
            avg({sql.IS_FLAGGED}::INT) AS flagged_share
        FROM bronze_orders WHERE customer_id IS NOT NULL AND discount_pct IS NOT NULL
        GROUP BY ALL ORDER BY total_orders, customer_id
    """
    pd.testing.assert_frame_equal(
        result.drop(columns="segment"),
        run_duckdb_query(any_dir, expected_sql).to_pandas(),
    )

    points = np.c_[
        np.log(result.total_orders), result.avg_discount_pct, result.flagged_share
    ]
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_centroid_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(5)]
        )
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        return squared_distances[np.arange(len(points)), labels], squared_distances.min(
            axis=1
        )

    assert set(result.segment) == set(range(5))
    assigned_dist, nearest_dist = compute_centroid_distances(result.segment.to_numpy())
    assert (assigned_dist <= nearest_dist).mean() >= 0.95
    assert (
        assigned_dist.sum()
        <= compute_centroid_distances(np.arange(len(points)) * 5 // len(points))[
            0
        ].sum()
    )


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_rare_customer_profiles_get_separate_segments(spark, kinds):
    discounts = [0] * 300 + ["0.01", "0.02", "0.03", "80"][: kinds - 1]
    orders = [dict(customer_id=i, discount_pct=pct) for i, pct in enumerate(discounts)]
    features_df = segments.compute_discount_features(
        audit_orders(create_bronze_layer(spark, orders=orders).orders)
    )
    assignments = set(
        collect_tuples(
            segments.segment_customers(features_df), "avg_discount_pct", "segment"
        )
    )
    assert len(assignments) == len({segment for _, segment in assignments}) == kinds


def test_cost_estimates_beat_global_cost_ratio_baseline(spark, sized_dir):
    result = models.estimate_missing_product_cost(spark, sized_dir).where(
        "cost_usd > 0"
    )
    price, cost, estimate = np.array(
        collect_tuples(result.select(result.columns[2:])), dtype=float
    ).T
    baseline = price * np.median(cost / price)
    assert (
        np.median(abs(estimate - cost) / cost)
        < np.median(abs(baseline - cost) / cost) / 2
    )


def test_every_priced_row_gets_cost_estimate_without_target_leakage(spark, any_dir):
    products_df = read_bronze(spark, any_dir).products
    result = costs.estimate_costs(products_df)
    priced_sql = """
        SELECT product_id, category, price_usd, cost_usd FROM bronze_products WHERE price_usd > 0
    """
    assert_same_table(
        result.drop("estimated_cost_usd"), run_duckdb_query(any_dir, priced_sql)
    )
    assert all(
        0 < estimate < np.inf
        for (estimate,) in collect_tuples(result, "estimated_cost_usd")
    )

    first_labelled_id = result.where("cost_usd > 0").agg(F.min("product_id")).first()[0]
    is_first = col("product_id") == first_labelled_id
    expected = result.where(is_first).drop("cost_usd").toArrow()
    for cost in (None, 99_999):
        new_cost = when(is_first, cost).otherwise(col("cost_usd"))
        modified_df = products_df.withColumn("cost_usd", new_cost)
        assert_same_table(
            costs.estimate_costs(modified_df).where(is_first).drop("cost_usd"), expected
        )


def test_cost_estimate_requires_only_one_other_labelled_product(spark):
    def get_estimates(known_costs):
        rows = [
            dict(product_id=i, price_usd=10, cost_usd=known_costs.get(i))
            for i in range(40)
        ]
        result = costs.estimate_costs(
            create_bronze_layer(spark, products=rows).products
        )
        return dict(collect_tuples(result, "product_id", "estimated_cost_usd"))

    one_label_estimates = get_estimates({7: 4})
    assert one_label_estimates.pop(7) is None
    assert list(one_label_estimates.values()) == pytest.approx([4] * 39, rel=0.001)
    two_label_estimates = get_estimates({7: 4, 8: 6})
    assert (two_label_estimates[7], two_label_estimates[8]) == pytest.approx(
        (6, 4), rel=0.001
    )


def test_cost_ratios_use_leave_one_out_medians(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice([0, rng.randrange(25)]), rng.choice("aabbbc"), rng.randrange(9))
        for _ in range(70)
    ] + [(30, "alone", 5)]
    products = [
        dict(product_id=pid, category=cat, price_usd=10, cost_usd=cost)
        for pid, cat, cost in rows
    ]
    result = costs.estimate_costs(
        create_bronze_layer(spark, products=products).products
    )
    for product_id, category, _, _, estimate in collect_tuples(result):
        other_products = [
            (cat, cost) for pid, cat, cost in rows if pid != product_id and cost
        ]
        category_costs = [cost for cat, cost in other_products if cat == category]
        weight = len(category_costs) / (len(category_costs) + 0.5)
        global_term = median_low(cost for _, cost in other_products) ** (1 - weight)
        assert estimate == pytest.approx(
            median_low(category_costs or [1]) ** weight * global_term, rel=0.001
        )


def reference_ridge_effects(rows):
    """Compute ridge effects from a design matrix with one row per order and one per penalty."""
    row_levels = [list(zip(effects.FACTORS, row)) for row in rows]
    levels = [
        ("intercept", None),
        *dict.fromkeys(level for row in row_levels for level in row),
    ]
    design = np.array(
        [[True] + [level in row for level in levels[1:]] for row in row_levels]
    )
    penalties = np.sqrt(0.001 * len(rows)) * np.eye(len(levels))[1:]
    target = [float(row[-1]) for row in rows] + [0] * len(penalties)
    solution = np.linalg.lstsq(np.vstack([design, penalties]), target)[0]
    return dict(zip(levels, zip(design.sum(axis=0), solution)))


def assert_effects(result, data_dir):
    training_sql = (
        f"SELECT {', '.join(effects.FACTORS)}, {sql.LEAKAGE} AS y FROM bronze_orders"
    )
    expected = reference_ridge_effects(
        collect_tuples(
            run_duckdb_query(data_dir, f"{training_sql} WHERE y IS NOT NULL")
        )
    )
    rows = collect_tuples(result)
    assert len(rows) == len(expected)
    for factor, value, *metrics in rows:
        assert metrics == pytest.approx(expected[factor, value], rel=1e-7, abs=1e-7)


def test_effects_match_reference_ridge_solution(spark, any_dir):
    assert_effects(models.leakage_driver_effects(spark, any_dir), any_dir)


def test_high_cardinality_collinear_effects_converge_within_30_iterations(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    payment_by_device = {"app": "wallet", "desktop": "card", None: "invoice"}
    orders = [
        dict(
            source=f"s{source}",
            device=device,
            payment_method=payment_by_device[device],
            discount_pct=0,
        )
        | dict(
            subtotal_usd=source % 7 + rng.randrange(30 if device else 5), total_usd=0
        )
        for source in [*range(1100), *rng.choices(range(5), k=1000)]
        for device in [rng.choice(list(payment_by_device))]
    ]
    calls, original_step = [], effects._with_image
    monkeypatch.setattr(
        effects, "_with_image", lambda *args: calls.append(1) or original_step(*args)
    )
    data_dir = write_tables(tmp_path, {"bronze_orders": orders})
    assert_effects(models.leakage_driver_effects(spark, data_dir), data_dir)
    assert len(calls) <= 30


def test_ridge_penalty_shrinks_single_factor_effects(spark):
    orders = [
        dict(device=device, subtotal_usd=leakage, discount_pct=0, total_usd=0)
        for device, leakage in (("app", 30), (None, 10))
    ]
    audited_df = audit_orders(create_bronze_layer(spark, orders=orders).orders)
    result = effects.estimate_factor_effects(audited_df, ["device"], penalty=0.5)
    actual = {
        (factor, value): effect for factor, value, _, effect in collect_tuples(result)
    }
    expected = {("device", "app"): 5, ("device", None): -5, ("intercept", None): 20}
    assert actual == pytest.approx(expected)


def test_every_order_row_gets_finite_anomaly_score(spark, any_dir):
    result = models.order_anomaly_scores(spark, any_dir).toArrow()
    orders = run_duckdb_query(
        any_dir,
        "SELECT order_id, customer_id, order_time, total_usd FROM bronze_orders",
    )
    assert_same_table(result.select(orders.column_names), orders)
    assert all(
        0 <= score < np.inf for (score,) in collect_tuples(result, "anomaly_score")
    )


def test_anomaly_scores_distinguish_extreme_signal_values(spark):
    order_exprs = [
        "id AS order_id",
        "id AS customer_id",
        "id AS order_time",
        "id AS total_usd",
    ]
    signals_df = spark.range(4).selectExpr(
        *order_exprs, "float(power(1e9, id)) AS one", "one AS other"
    )
    scores = collect_tuples(
        anomalies.score_anomalies(signals_df).orderBy("order_id"), "anomaly_score"
    )
    assert np.exp(scores).ravel() == pytest.approx([1, 4 / 3, 2, 4])


def test_injected_anomalies_that_pass_audit_rules_get_high_scores(spark, shop_dir):
    bronze = read_bronze(spark, shop_dir)
    product_id, price = collect_tuples(
        run_duckdb_query(
            shop_dir,
            "SELECT product_id, unit_price_usd FROM bronze_order_items WHERE unit_price_usd > 100"
            " GROUP BY ALL ORDER BY count(*) DESC LIMIT 1",
        )
    )[0]
    [(customer_id,)] = collect_tuples(
        run_duckdb_query(shop_dir, "SELECT mode(customer_id) FROM bronze_orders")
    )
    # Synthetic orders: one heavily underpriced, and one whose subtotal does not match its line items.
    order = dict(customer_id=customer_id, discount_pct=0, subtotal_usd=1, total_usd=1)
    injected = create_bronze_layer(
        spark,
        orders=[dict(order, order_id=-1), dict(order, order_id=-2)],
        order_items=[
            dict(
                order_id=order_id,
                product_id=product_id,
                unit_price_usd=usd,
                quantity=1,
                line_total_usd=usd,
            )
            for order_id, usd in ((-1, 1), (-2, price))
        ],
    )
    signals_df = anomalies.compute_anomaly_signals(
        audit_orders(bronze.orders.unionByName(injected.orders)),
        bronze.order_items.unionByName(injected.order_items),
        bronze.customers,
    )
    scores = (
        anomalies.score_anomalies(signals_df)
        .toArrow()
        .to_pandas()
        .set_index("order_id")
    )
    assert (scores.anomaly_score.rank(pct=True)[[-1, -2]] > 0.97).all()
    assert list(scores.main_signal[[-1, -2]]) == [
        "lines_off_usual_price",
        "subtotal_off_lines",
    ]
