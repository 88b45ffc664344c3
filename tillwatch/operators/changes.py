"""Change data capture (CDC) for orders. Changes are applied by event time, not arrival time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, when

from tillwatch.operators.silver import audit_orders
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy
from tillwatch.scale.windows import add_bucketed_window_columns

CHANGE_SORT_KEY = ("changed_at", "change_id")


def get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return the latest change for each order."""
    latest_change = max_by(struct(*changes_df.columns), struct(*CHANGE_SORT_KEY))
    return (
        changes_df.groupBy("order_id")
        .agg(latest_change.alias("change"))
        .select("change.*")
    )


def filter_newer_changes(latest_df: DataFrame, applied_df: DataFrame) -> DataFrame:
    """Keep the rows of ``get_latest_changes`` that are newer than their order's last applied change."""
    watermarks_df = applied_df.select(
        "order_id", struct(*CHANGE_SORT_KEY).alias("applied")
    )
    is_newer = col("applied").isNull() | (struct(*CHANGE_SORT_KEY) > col("applied"))
    return (
        latest_df.join(watermarks_df, "order_id", "left")
        .filter(is_newer)
        .select(*latest_df.columns)
    )


def audit_versions(
    changes_df: DataFrame, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Audit each change as a version of its order. Audit columns are null for deletes."""
    audit_columns = ("discount_diff_usd", "discount_status")
    return audit_orders(changes_df, policy).select(
        "change_id",
        "order_id",
        col("changed_at").alias("valid_from"),
        "is_deleted",
        *(when(~col("is_deleted"), col(name)).alias(name) for name in audit_columns),
    )


def build_version_history(versions_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from the output of ``audit_versions``.

    Redelivered changes are deduplicated before ``version_no`` and ``valid_to`` are assigned.
    """
    history_df = add_bucketed_window_columns(
        versions_df.distinct(),
        group=["order_id"],
        order=["valid_from", "change_id"],
        running={"version_no": lit(1)},
        following={"valid_to": "valid_from"},
    )
    return history_df.select(
        "change_id",
        "order_id",
        "version_no",
        "valid_from",
        "valid_to",
        "is_deleted",
        "discount_diff_usd",
        "discount_status",
    )
