"""Queries that train a model on the audited data and apply it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.clock import to_day
from tillwatch.functions.rules import is_flagged
from tillwatch.models import anomalies, costs, effects, forecast, segments
from tillwatch.models.flagging import FlagModel
from tillwatch.operators.channels import compute_daily_under_billing
from tillwatch.queries.inputs import open_layers
from tillwatch.scale.lineage import materialize
from tillwatch.session import new_scratch_path
from tillwatch.sources.tables import read_bronze

# Default train/test split date: backtests train on the orders placed before it.
BACKTEST_CUTOFF = date(2024, 10, 1)


def predict_flagged_orders(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = BACKTEST_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Train and save a flagged-order classifier, then score orders on or after the cutoff."""
    orders = open_layers(spark, data_dir).silver_orders
    is_before_cutoff = to_day("order_time") < cutoff
    model_path = model_dir or new_scratch_path(spark, "model")
    FlagModel.train(orders.filter(is_before_cutoff)).save(model_path)
    scored = FlagModel.load(spark, model_path).score(orders.filter(~is_before_cutoff))
    return scored.select(
        "order_id", "order_time", is_flagged().alias("flagged"), "score"
    )


def forecast_daily_leakage(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Forecast under-billing per channel for four weeks from the cutoff and join the actuals."""
    daily = materialize(
        compute_daily_under_billing(open_layers(spark, data_dir).silver_orders)
    )
    return forecast.join_actuals(forecast.forecast_under_billing(daily, cutoff), daily)


def customer_discount_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by ordering and discount behavior."""
    orders = open_layers(spark, data_dir).silver_orders
    return segments.segment_customers(segments.compute_discount_features(orders))


def estimate_missing_product_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the unit cost of each priced product from the rest of the catalog."""
    return costs.estimate_costs(read_bronze(spark, data_dir).products)


def leakage_driver_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate leakage effects of channel, device and payment method, controlling for the rest."""
    return effects.estimate_factor_effects(open_layers(spark, data_dir).silver_orders)


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's anomaly score and its top contributing signal."""
    layers = open_layers(spark, data_dir)
    signals = anomalies.compute_anomaly_signals(
        layers.silver_orders, layers.bronze.order_items, layers.silver_customers
    )
    return anomalies.score_anomalies(signals)
