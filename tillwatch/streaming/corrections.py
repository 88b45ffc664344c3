"""Streaming jobs that process order corrections."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tillwatch.plans.corrections import (
    ORDER_HISTORY,
    apply_changes,
    extend_history,
    initialize_summaries,
)
from tillwatch.plans.summaries import Summary
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy
from tillwatch.schemas import ORDERS
from tillwatch.sources.store import Store
from tillwatch.streaming.sink import StreamJob


def apply_order_corrections(
    changes_df: DataFrame, store: Store, summaries: Sequence[Summary] = ()
) -> StreamJob:
    """Apply the change stream to the store's ``bronze_orders`` and update the given summaries."""
    store.ensure_buckets(ORDERS.bronze_name, ORDERS.key)
    initialize_summaries(store, summaries)
    process_batch = partial(apply_changes, summaries=summaries)
    return StreamJob(changes_df, store, "order_changes", process_batch).writing_to(
        ORDERS.bronze_name
    )


def maintain_order_history(
    changes_df: DataFrame, store: Store, policy: AuditPolicy = DEFAULT_POLICY
) -> StreamJob:
    """Record every version of each corrected order in ``ORDER_HISTORY``."""
    return StreamJob(
        changes_df, store, ORDER_HISTORY, partial(extend_history, policy=policy)
    )
