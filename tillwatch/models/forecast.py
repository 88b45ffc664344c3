"""Forecast each channel's daily under-billing."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    weekday,
    when,
)

from tillwatch.functions.money import coalesce_zero, round_amount
from tillwatch.scale.joins import join_null_safe

_RECENT_WEEKS = 8
_HISTORY_WEEKS = 52
# Pseudo-count of orders added to each weekday to smooth a channel's weekly seasonality.
_PRIOR_WEEKDAY_ORDERS = 20
# Lower and upper bounds on a channel's forecast level, as multiples of its recent mean.
_LEVEL_BOUNDS = (0.6, 1.6)

_FORECAST_TARGETS = {
    "forecast_orders": "under_billed_orders",
    "forecast_usd": "shortfall",
}


def forecast_under_billing(
    daily_df: DataFrame, start_date: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast under-billing per channel for ``horizon_days`` days from ``start_date``.

    ``daily_df`` is the output of ``compute_daily_under_billing``. Only rows before ``start_date``
    are used.

    Billing errors are rare and their amounts have high variance, so a few weeks of data estimate a
    channel's volume well but its loss per order poorly. The level is therefore the recent volume
    times the past year's loss per order, clamped around the recent mean in case the channel has
    changed. It is then scaled by the channel's day-of-week seasonality in order volume.
    """
    age_days = datediff(lit(start_date), "order_date")
    is_recent = age_days <= 7 * _RECENT_WEEKS
    in_past_year = age_days <= 7 * _HISTORY_WEEKS

    def sum_where(column: str, condition: Column) -> Column:
        return coalesce_zero(F.sum(when(condition, col(column)))).cast("double")

    def estimate_level(metric: str) -> Column:
        recent_mean = sum_where(metric, is_recent) / (7 * _RECENT_WEEKS)
        volume = sum_where("total_orders", is_recent) / (7 * _RECENT_WEEKS)
        rate = try_divide(
            sum_where(metric, in_past_year), sum_where("total_orders", in_past_year)
        )
        lower_bound, upper_bound = (recent_mean * factor for factor in _LEVEL_BOUNDS)
        return least(greatest(volume * rate, lower_bound), upper_bound)

    mean_weekday_orders = (
        sum_where("total_orders", in_past_year) / 7 + _PRIOR_WEEKDAY_ORDERS
    )
    weekday_orders = (
        sum_where("total_orders", in_past_year & (weekday("order_date") == day))
        for day in range(7)
    )
    seasonality = array(
        *((n + _PRIOR_WEEKDAY_ORDERS) / mean_weekday_orders for n in weekday_orders)
    )
    channels_df = (
        daily_df.filter(age_days > 0)
        .groupBy("source")
        .agg(
            seasonality.alias("pattern"),
            *(
                estimate_level(metric).alias(name)
                for name, metric in _FORECAST_TARGETS.items()
            ),
        )
    )
    forecast_dates = sequence(
        lit(start_date), lit(start_date + timedelta(days=horizon_days - 1))
    )
    weekday_factor = get("pattern", weekday("forecast_date"))
    return channels_df.withColumn("forecast_date", explode(forecast_dates)).select(
        "source",
        "forecast_date",
        *((col(name) * weekday_factor).alias(name) for name in _FORECAST_TARGETS),
    )


def join_actuals(forecast_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Join a forecast to the actuals from ``compute_daily_under_billing`` by channel and date."""
    actuals_df = daily_df.withColumnRenamed("order_date", "forecast_date")
    join_keys = ["source", "forecast_date"]
    return join_null_safe(forecast_df, actuals_df, join_keys, "left").select(
        *join_keys,
        coalesce_zero("under_billed_orders").alias("actual_orders"),
        round_amount(coalesce_zero("shortfall")).alias("actual_usd"),
        *_FORECAST_TARGETS,
    )
