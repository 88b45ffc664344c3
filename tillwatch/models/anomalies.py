"""Score orders by how rare their amounts, line items and customer context are.

Each order gets several signals, where larger values are more anomalous. An order's rarity for a
signal is its inverse empirical p-value: n if only one order in n is at least as extreme. The score
is the log of the mean rarity, following Wilson, "The harmonic mean p-value" (2019): a single extreme
signal counts in full, while correlated signals, such as order size and line count, do not compound.
The method needs no labels, weights or thresholds.
"""

from collections import Counter, defaultdict
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    datediff,
    exp,
    floor,
    get,
    greatest,
    lit,
    log,
    log1p,
    signum,
    when,
)

from tillwatch.functions.clock import to_day
from tillwatch.functions.money import coalesce_zero
from tillwatch.scale.joins import find_hot_keys, join_lookup
from tillwatch.scale.lineage import materialize

_PASSTHROUGH_COLUMNS = ("order_id", "customer_id", "order_time", "total_usd")
# Signals are binned on a log scale, so even the largest float only reaches bin 1,420.
_BINS_PER_LOG_UNIT = 16
# Shrinkage prior: a customer's history gets 50% weight at this many other orders.
_PRIOR_ORDERS = 2


def compute_anomaly_signals(
    audited_orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each order row with its anomaly signals. Signals that cannot be computed are null."""
    orders = audited_orders.select(
        *_PASSTHROUGH_COLUMNS,
        "subtotal_usd",
        "expected_tota_usd",
        col("discount_pct").cast("double").alias("discount"),
        _signed_log("subtotal_usd").alias("size"),
    )
    customer_stats = orders.groupBy("customer_id").agg(
        *(F.sum(measure).alias(f"{measure}_sum") for measure in ("size", "discount")),
        *(
            F.count(measure).alias(f"{measure}_count")
            for measure in ("size", "discount")
        ),
    )
    accounts = customers.groupBy("customer_id").agg(
        F.min("signup_date").alias("signup_date"), lit(True).alias("is_known")
    )
    orders_with_lines = join_lookup(
        orders, _aggregate_line_features(items), ["order_id"]
    )
    enriched_orders = join_lookup(
        orders_with_lines,
        customer_stats.join(accounts, "customer_id", "left"),
        ["customer_id"],
        hot=find_hot_keys(orders, ["customer_id"]),
    )
    amount_columns = ("discount", "subtotal_usd", "total_usd")
    signals = {
        "large_amount": col("size"),
        "billed_off_discount": _abs_log_diff("expected_tota_usd", "total_usd"),
        "subtotal_off_lines": _abs_log_diff(
            coalesce_zero("lines_billed"), "subtotal_usd"
        ),
        "lines_off_usual_price": _abs_log_diff("lines_usual", "lines_billed"),
        "many_lines": log("line_count"),
        "large_quantity": _signed_log("largest_quantity"),
        "amount_unlike_customer": F.abs(_deviation_from_customer_baseline("size")),
        "discount_above_customer": _deviation_from_customer_baseline("discount"),
        "before_signup": datediff("signup_date", to_day("order_time")),
        "unknown_customer": col("is_known").isNull(),
        "missing_amounts": sum(
            col(column).isNull().cast("int") for column in amount_columns
        ),
    }
    return enriched_orders.select(
        *_PASSTHROUGH_COLUMNS,
        *(signal.cast("float").alias(name) for name, signal in signals.items()),
    )


def score_anomalies(signals: DataFrame) -> DataFrame:
    """Compute ``anomaly_score`` and ``main_signal`` from ``compute_anomaly_signals`` output."""
    signal_names = [
        name for name in signals.columns if name not in _PASSTHROUGH_COLUMNS
    ]
    binned = materialize(
        signals.withColumns({name: _bin_signal(name) for name in signal_names})
    )
    bin_counts = (
        binned.unpivot([], signal_names, "signal", "bin")
        .groupBy("signal", "bin")
        .count()
    )
    histograms = defaultdict(Counter)
    # Safe to collect: there is at most one row per signal and bin.
    for name, bin_index, order_count in bin_counts.collect():
        histograms[name][bin_index] = order_count

    rarities = binned.withColumns(
        {
            name: get(_build_rarity_lookup(histograms[name]), col(name))
            for name in signal_names
        }
    )
    max_rarity = greatest(*signal_names)
    main_signal = coalesce(
        *(when(col(name) == col("rarest"), name) for name in signal_names)
    )
    return rarities.withColumn("rarest", max_rarity).select(
        *_PASSTHROUGH_COLUMNS,
        log(sum(col(name) for name in signal_names) / len(signal_names)).alias(
            "anomaly_score"
        ),
        when(col("rarest") > 1, main_signal).alias("main_signal"),
    )


def _aggregate_line_features(items: DataFrame) -> DataFrame:
    """Aggregate line items per order, both as billed and at each product's geometric mean price."""
    price = col("unit_price_usd")
    geometric_mean = exp(avg(log(price)))
    typical_prices = (
        items.filter(price > 0).groupBy("product_id").agg(geometric_mean.alias("usual"))
    )
    return (
        join_lookup(
            items.filter(col("order_id").isNotNull()), typical_prices, ["product_id"]
        )
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.max("quantity").alias("largest_quantity"),
            F.sum("line_total_usd").alias("lines_billed"),
            F.sum(coalesce("usual", price) * col("quantity")).alias("lines_usual"),
        )
    )


def _signed_log(amount: Column | str) -> Column:
    """Apply asinh, which is log-like for large amounts but defined for zero and negative ones."""
    # Spark's asinh returns negative infinity for large negative inputs.
    return signum(amount) * asinh(F.abs(amount))


def _abs_log_diff(expected: Column | str, actual: Column | str) -> Column:
    return F.abs(_signed_log(expected) - _signed_log(actual))


def _deviation_from_customer_baseline(measure: str) -> Column:
    """Return the deviation from the mean of the customer's other orders, shrunk if they are few."""
    other_count = col(f"{measure}_count") - 1
    other_sum = col(f"{measure}_sum") - col(measure)
    return (col(measure) * other_count - other_sum) / (other_count + _PRIOR_ORDERS)


def _bin_signal(signal: str) -> Column:
    """Bin a signal on a log scale. Null and negative values go to bin 0, which has rarity 1."""
    scaled = log1p(greatest(col(signal), lit(0.0))) * _BINS_PER_LOG_UNIT
    return floor(scaled).cast("int")


def _build_rarity_lookup(histogram: Counter) -> Column:
    descending_bins = range(max(histogram, default=-1), -1, -1)
    tail_counts = list(
        accumulate(histogram[bin_index] for bin_index in descending_bins)
    )[::-1]
    return lit([tail_counts[0] / count for count in tail_counts] or [1.0])
