"""Incrementally update discount bursts from a batch of orders, without scanning full history."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, unix_date

from tillwatch.functions.clock import to_day
from tillwatch.operators.bursts import (
    BURST_KEY,
    BurstRule,
    find_bursts,
    merge_runs,
    explode_runs_by_day,
)
from tillwatch.scale.joins import join_lookup
from tillwatch.scale.lineage import materialize, release_materialized
from tillwatch.session import run_concurrently
from tillwatch.sources.store import Transaction

DISCOUNT_BURSTS = "discount_bursts"
DISCOUNT_RUNS = "discount_runs"
ORDER_EVENTS = "discount_sightings"
RESENT_ORDER_EVENTS = "resent_discount_sightings"

_ORDER_KEY = ["order_id", "customer_id"]
_EVENT_KEY = [*_ORDER_KEY, "order_time"]
_CUSTOMER_DAY_KEY = ["day", "customer_id"]
_RUN_DAY_KEY = ["day", *BURST_KEY]


def extend_bursts(
    commit: Transaction, arrived: DataFrame, rule: BurstRule = BurstRule()
) -> None:
    """Merge ``select_discounted_orders`` output into each customer's stored runs on nearby days."""
    events = materialize(_get_order_events(commit, arrived))
    order_time = col("order_time")
    new_runs = _events_to_runs(
        events.filter(col("discount_pct").isNotNull()), order_time, order_time
    )
    nearby_runs = new_runs.limit(0)
    if DISCOUNT_RUNS in commit:
        lookup_days = explode_runs_by_day(
            _events_to_runs(events, order_time - rule.gap, order_time + rule.gap)
        )
        nearby_runs = commit.read_matching(
            DISCOUNT_RUNS, lookup_days.select(_CUSTOMER_DAY_KEY)
        ).drop("day")
    superseded_runs = materialize(nearby_runs.distinct())

    runs = explode_runs_by_day(merge_runs(new_runs.unionByName(superseded_runs), rule))
    new_events = events.filter("is_new").select(_EVENT_KEY)
    writes = [
        partial(
            commit.upsert,
            DISCOUNT_RUNS,
            runs,
            _RUN_DAY_KEY,
            explode_runs_by_day(superseded_runs),
            "day",
        ),
        partial(commit.append, ORDER_EVENTS, new_events, bucket_by="order_id"),
        partial(_upsert_resent_events, commit, events),
    ]
    runs, *_ = run_concurrently(commit.spark, writes)

    is_candidate = col("sightings") >= rule.min_orders
    resent_events = commit.read_matching(
        RESENT_ORDER_EVENTS, runs.filter(is_candidate).select(_CUSTOMER_DAY_KEY)
    )
    bursts = find_bursts(runs.filter(is_candidate), resent_events, rule)
    commit.upsert(
        DISCOUNT_BURSTS,
        bursts,
        BURST_KEY,
        superseded_runs.filter(is_candidate),
        "customer_id",
    )
    release_materialized(events, superseded_runs)


def _get_order_events(commit: Transaction, arrived: DataFrame) -> DataFrame:
    """Return all events for the incoming orders. Stored-only events have a null discount."""
    events = arrived.withColumn("is_new", lit(True))
    if ORDER_EVENTS in commit:
        stored_events = commit.read_matching(ORDER_EVENTS, arrived.select(_ORDER_KEY))
        flagged_events = stored_events.withColumn("is_new", lit(False))
        events = events.unionByName(flagged_events, allowMissingColumns=True)
    return events.groupBy(_EVENT_KEY).agg(
        bool_and("is_new").alias("is_new"), F.max("discount_pct").alias("discount_pct")
    )


def _events_to_runs(
    sightings: DataFrame, start_time: Column, end_time: Column
) -> DataFrame:
    return sightings.select(
        "customer_id",
        start_time.alias("first_order_time"),
        end_time.alias("last_order_time"),
        col("is_new").cast("long").alias("sightings"),
        col("discount_pct").alias("max_discount_pct"),
    )


def _upsert_resent_events(commit: Transaction, sightings: DataFrame) -> None:
    duplicate_keys = sightings.groupBy(_ORDER_KEY).count().filter(col("count") > 1)
    resent_events = join_lookup(
        sightings.select(_EVENT_KEY), duplicate_keys, _ORDER_KEY, "left_semi"
    )
    events_with_day = resent_events.withColumn("day", unix_date(to_day("order_time")))
    commit.upsert(RESENT_ORDER_EVENTS, events_with_day, _EVENT_KEY, bucket_by="day")
