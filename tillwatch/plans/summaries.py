"""Materialized order summaries that are updated incrementally instead of being recomputed."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillwatch.functions.clock import to_day, to_month_start
from tillwatch.functions.money import coalesce_zero, round_amount
from tillwatch.operators import gold
from tillwatch.operators.silver import audit_orders
from tillwatch.operators.totals import (
    build_order_rollup_exprs,
    join_customers,
    aggregate_order_totals,
    scale_order_totals,
)
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy
from tillwatch.sources.store import Transaction

CHANNEL_ABUSE = "channel_abuse"
DAILY_ABUSE = "daily_abuse"
CUSTOMER_RISK = "customer_risk"
MONTHLY_BILLING = "monthly_billing"


@dataclass(frozen=True)
class Summary:
    """A materialized table that ``publish`` derives from order totals grouped by ``keys``.

    The unrounded totals are stored in a companion table. They add and subtract exactly, so any
    sequence of incremental updates gives the same result as a full rebuild. For a summary that
    grows with order volume, set ``bucket_by`` to its first key.
    """

    name: str
    keys: Mapping[str, Column]
    publish: Callable[[DataFrame], DataFrame]
    policy: AuditPolicy = DEFAULT_POLICY
    bucket_by: str | None = None

    @property
    def opening_name(self) -> str:
        """The name of the snapshot table holding the summary before any corrections."""
        return f"{self.name}_opening"

    def rebuild(self, txn: Transaction, orders: DataFrame) -> None:
        """Recompute the summary from all orders, overwriting the stored version."""
        txn.forget(self.name, self._totals_name)
        self.adjust(txn, orders)

    def adjust(
        self, txn: Transaction, added: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Add the ``added`` orders and retract the ``removed``, upserting only affected keys."""
        keys = list(self.keys)
        partials = self._totals(added)
        if removed is not None:
            partials = partials.unionByName(
                scale_order_totals(self._totals(removed), -1)
            )
        if self._totals_name in txn:
            partials = partials.unionByName(
                txn.read_matching(self._totals_name, partials.select(keys))
            )
        combined = partials.groupBy(keys).agg(*build_order_rollup_exprs())
        totals = txn.upsert(self._totals_name, combined, keys, bucket_by=self.bucket_by)
        has_orders = col("total_orders") > 0
        published = self.publish(totals.filter(has_orders))
        txn.upsert(
            self.name, published, keys, totals.filter(~has_orders), self.bucket_by
        )

    @property
    def _totals_name(self) -> str:
        return f"{self.name}_totals"

    def _totals(self, orders: DataFrame) -> DataFrame:
        key_cols = (expr.alias(name) for name, expr in self.keys.items())
        return aggregate_order_totals(audit_orders(orders, self.policy), *key_cols)


def define_channel_abuse(policy: AuditPolicy = DEFAULT_POLICY) -> Summary:
    """Define the summary of discount depth, leakage and the abuse flag per channel."""
    return _define_abuse_summary(CHANNEL_ABUSE, {"source": col("source")}, policy)


def define_daily_abuse(policy: AuditPolicy = DEFAULT_POLICY) -> Summary:
    """Define the summary of discount depth, leakage and the abuse flag per day and channel."""
    keys = {"order_date": to_day("order_time"), "source": col("source")}
    return _define_abuse_summary(DAILY_ABUSE, keys, policy)


def define_customer_risk(
    customers: DataFrame, policy: AuditPolicy = DEFAULT_POLICY
) -> Summary:
    """Define the risk profile summary for the customers present in ``customers``."""

    def build_profiles(totals: DataFrame) -> DataFrame:
        return gold.build_risk_profile(join_customers(totals, customers), policy)

    key = "customer_id"
    return Summary(
        CUSTOMER_RISK, {key: col(key)}, build_profiles, policy, bucket_by=key
    )


def define_monthly_billing() -> Summary:
    """Define the summary of order count, billed amount and leakage per month."""

    def select_metrics(totals: DataFrame) -> DataFrame:
        return totals.select(
            "order_month",
            col("total_orders").alias("orders"),
            *(
                round_amount(coalesce_zero(amount)).alias(amount)
                for amount in ("billed", "leakage")
            ),
        )

    return Summary(
        MONTHLY_BILLING, {"order_month": to_month_start("order_time")}, select_metrics
    )


def find_tier_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the customers whose risk tier differs between two ``customer_risk`` snapshots."""
    metrics = {"risk": "risk_category", "leakage": "total_dis_leakage"}
    comparison = _compare_snapshots(before, after, gold.ACCOUNT_KEY, metrics)
    return comparison.filter(~col("risk_before").eqNullSafe(col("risk_after")))


def build_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two ``monthly_billing`` snapshots, filling months missing from either with zeros."""
    metrics = {name: name for name in ("orders", "billed", "leakage")}
    comparison = _compare_snapshots(before, after, ("order_month",), metrics)
    return comparison.withColumns(
        {name: coalesce_zero(name) for name in comparison.columns[1:]}
    )


def _define_abuse_summary(
    name: str, keys: Mapping[str, Column], policy: AuditPolicy
) -> Summary:
    return Summary(
        name, keys, partial(gold.discount_abuse, keys=list(keys), policy=policy), policy
    )


def _compare_snapshots(
    before: DataFrame,
    after: DataFrame,
    keys: tuple[str, ...],
    metrics: Mapping[str, str],
) -> DataFrame:
    state = col("state")
    snapshots = before.withColumn("state", lit("before")).unionByName(
        after.withColumn("state", lit("after"))
    )
    return snapshots.groupBy(*keys).agg(
        *(
            F.max(when(state == label, col(column))).alias(f"{metric}_{label}")
            for metric, column in metrics.items()
            for label in ("before", "after")
        )
    )
