"""Apply one batch of order corrections to stored tables.

Batches come from ``streaming.corrections`` and may arrive out of order, overlap or be replayed.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwatch.operators.changes import (
    audit_versions,
    get_latest_changes,
    filter_newer_changes,
    build_version_history,
)
from tillwatch.plans.summaries import Summary
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy
from tillwatch.scale.lineage import materialize, release_materialized
from tillwatch.schemas import ORDERS
from tillwatch.session import run_concurrently
from tillwatch.sources.store import Transaction, Store

APPLIED_CHANGES = "applied_changes"
SUPERSEDED_ORDERS = "superseded_orders"
ORDER_HISTORY = "order_history"

_ORDER_KEY = [ORDERS.key]


def initialize_summaries(store: Store, summaries: Sequence[Summary]) -> None:
    """Bring each summary up to date with the stored orders and snapshot its initial state.

    A summary is rebuilt if it is new, or if the orders were modified without updating it.
    """
    store.refresh()
    for summary in summaries:
        if store.marks.get(_revision_marker_name(summary)) != store.revision(
            ORDERS.bronze_name
        ):
            with store.commit() as commit:
                summary.rebuild(commit, commit.read(ORDERS.bronze_name))
                commit.marks[_revision_marker_name(summary)] = commit.revision(
                    ORDERS.bronze_name
                )
                if summary.opening_name not in commit:
                    commit.keep_as(summary.name, summary.opening_name)
                    commit.tie(ORDERS.bronze_name, summary.opening_name)


def apply_changes(
    commit: Transaction, changes: DataFrame, summaries: Sequence[Summary] = ()
) -> None:
    """Upsert or delete each order according to its latest change, and update the summaries.

    The last change applied to each order is recorded, including deletes, so that late-arriving
    older changes are ignored. Replaced and deleted rows are archived in ``SUPERSEDED_ORDERS``.
    """
    latest_changes = get_latest_changes(changes)
    if APPLIED_CHANGES in commit:
        latest_changes = filter_newer_changes(
            latest_changes,
            commit.read_matching(APPLIED_CHANGES, changes.select(_ORDER_KEY)),
        )
    effective_changes = commit.upsert(
        APPLIED_CHANGES, latest_changes, _ORDER_KEY, bucket_by=ORDERS.key
    )
    commit.tie(ORDERS.bronze_name, APPLIED_CHANGES, SUPERSEDED_ORDERS)

    is_deleted = col("is_deleted")
    old_orders = commit.read_matching(
        ORDERS.bronze_name, effective_changes.select(_ORDER_KEY)
    )
    new_orders = effective_changes.filter(~is_deleted).select(*ORDERS.columns)
    added, removed = run_concurrently(
        commit.spark,
        [
            partial(
                commit.upsert,
                ORDERS.bronze_name,
                new_orders,
                _ORDER_KEY,
                effective_changes.filter(is_deleted),
            ),
            partial(commit.append, SUPERSEDED_ORDERS, old_orders),
        ],
    )
    run_concurrently(
        commit.spark,
        (partial(summary.adjust, commit, added, removed) for summary in summaries),
    )
    for summary in summaries:
        commit.marks[_revision_marker_name(summary)] = commit.revision(
            ORDERS.bronze_name
        )


def extend_history(
    commit: Transaction, changes: DataFrame, policy: AuditPolicy = DEFAULT_POLICY
) -> None:
    """Merge the changes into the order version history, writing only the affected orders."""
    versions = audit_versions(changes, policy)
    if ORDER_HISTORY in commit:
        stored_versions = commit.read_matching(
            ORDER_HISTORY, changes.select(_ORDER_KEY)
        )
        versions = versions.unionByName(stored_versions.select(*versions.columns))
    # Version numbering samples its input first, so materialize to avoid scanning the buckets twice.
    affected_versions = materialize(versions)
    commit.upsert(
        ORDER_HISTORY,
        build_version_history(affected_versions),
        ["change_id"],
        bucket_by=ORDERS.key,
    )
    release_materialized(affected_versions)


def _revision_marker_name(summary: Summary) -> str:
    """Return the name of the marker that records which orders revision a summary reflects."""
    return f"{summary.name}.orders_revision"
