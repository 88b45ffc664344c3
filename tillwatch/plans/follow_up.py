"""Compare the findings of two audits, each read from the gold views of its own database."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col

from tillwatch.functions.rules import HIGH, YES, first_matching_label

# Maps each finding to its source view, SQL predicate and entity key columns.
_FINDING_DEFINITIONS = {
    "discount_abuse": (
        "gold_discount_abuse_analysis",
        f"discount_abuse_flag = '{YES}'",
        "source",
    ),
    "high_risk": (
        "gold_customer_risk_profile",
        f"risk_category = '{HIGH}'",
        "customer_id, country",
    ),
    "loss_making": (
        "gold_margin_performance",
        "gross_profit < 0",
        "product_id, product_name AS name, product_category AS category",
    ),
}


def compare_findings(spark: SparkSession, earlier_db: str, later_db: str) -> DataFrame:
    """Return every finding from two published databases, with its entity key and ``status``.

    A finding is "recurring" if it is in both audits and "new" if it is only in the later one.
    Otherwise it is "resolved" if the entity appears in the later audit, and "inactive" if not.
    """
    evaluated_views = (
        spark.sql(
            f"SELECT {is_later} AS is_later, {predicate} AS found, '{finding}' AS finding, {key_columns}"
            f" FROM {database}.{view}"
        )
        for finding, (view, predicate, key_columns) in _FINDING_DEFINITIONS.items()
        for database, is_later in ((earlier_db, False), (later_db, True))
    )
    entities = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), evaluated_views
    )
    is_later = col("is_later")
    found = col("found")
    found_earlier = bool_or(found & ~is_later)
    found_later = bool_or(found & is_later)
    status_conditions = {
        "recurring": found_earlier & found_later,
        "new": found_later,
        "resolved": found_earlier & bool_or(is_later),
        "inactive": found_earlier,
    }
    return (
        entities.groupBy(entities.columns[2:])
        .agg(first_matching_label(status_conditions).alias("status"))
        .filter(col("status").isNotNull())
    )
