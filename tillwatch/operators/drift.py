"""Measure distribution drift between a delivery and the stored tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from tillwatch.scale.lineage import materialize
from tillwatch.scale.windows import add_bucketed_window_columns
from tillwatch.schemas import BRONZE_TABLES, Field, Table
from tillwatch.sources.tables import Bronze

# Non-id columns that are expected to have new values in every delivery.
_DRIFT_EXCLUDED_COLUMNS = ("name", "email", "order_time", "signup_date")
_COLUMN_KEY = ("table_name", "column_name")
_SIDES = ("stored", "delivered")


def get_drift_fields(table: Table) -> list[Field]:
    """Return the fields of a table whose distribution is expected to be stable."""
    return [
        field
        for field in table.fields
        if not field.name.endswith("_id") and field.name not in _DRIFT_EXCLUDED_COLUMNS
    ]


def compute_column_drift(
    stored: Bronze, delivered: Bronze, accepted: Column | None = None
) -> DataFrame:
    """Compute each column's value and null counts per side, unseen value count and ``distance``.

    The distance is the Kolmogorov-Smirnov statistic for numeric columns and the total variation
    distance for strings and booleans. It ranges from 0 to 1, and is null if either side has no
    non-null values. Each table is scanned once and aggregated to a count per distinct value.

    If ``accepted`` is given, only delivered rows that satisfy it are counted. For parsed records
    this is much cheaper than a filter, where Spark inlines the parsing expression once per field
    reference.
    """
    table_count_dfs = (
        _count_values(stored[table], delivered[table], table, accepted)
        for table in BRONZE_TABLES
    )
    counts_df = materialize(reduce(DataFrame.unionByName, table_count_dfs))
    is_numeric = col("number").isNotNull()
    is_non_null = is_numeric | col("text").isNotNull()
    non_null_counts = {
        side: when(is_non_null, col(side)).otherwise(0) for side in _SIDES
    }
    cumulative_df = add_bucketed_window_columns(
        counts_df,
        _COLUMN_KEY,
        ["number", "text"],
        running={f"{side}_so_far": count for side, count in non_null_counts.items()},
        overall={f"{side}_values": count for side, count in non_null_counts.items()},
    )

    # Compare proportions over a common denominator so that equal ones differ by exactly 0.
    stored_size, delivered_size = (
        col(f"{s}_values").cast("decimal(18,0)") for s in _SIDES
    )

    def scaled_abs_diff(suffix: str) -> Column:
        stored_count, delivered_count = (col(f"{side}{suffix}") for side in _SIDES)
        return F.abs(
            stored_count * delivered_size - delivered_count * stored_size
        ).cast("double")

    ks_numerator = F.max(when(is_numeric, scaled_abs_diff("_so_far")))
    tvd_numerator = F.sum(when(is_non_null, scaled_abs_diff(""))) / 2
    denominator = F.max(stored_size * delivered_size).cast("double")
    is_unseen = is_non_null & (col("stored") == 0)
    return cumulative_df.groupBy(*_COLUMN_KEY).agg(
        *(F.sum(non_null_counts[side]).alias(f"{side}_values") for side in _SIDES),
        *(
            F.sum(col(side) - non_null_counts[side]).alias(f"{side}_nulls")
            for side in _SIDES
        ),
        count_if(is_unseen).alias("unseen_values"),
        try_divide(coalesce(ks_numerator, tvd_numerator), denominator).alias(
            "distance"
        ),
    )


def _count_values(
    stored: DataFrame, delivered: DataFrame, table: Table, accepted: Column | None
) -> DataFrame:
    """Count the occurrences of each value on each side.

    Table and column names are added after aggregation, so they are not carried on every input row.
    """
    fields = get_drift_fields(table)
    column_names = [field.name for field in fields]
    stored_df, delivered_df = (
        rows.withColumn("side", lit(i)) for i, rows in enumerate((stored, delivered))
    )
    if accepted is not None:
        delivered_df = delivered_df.withColumns(
            {name: when(accepted, col(name)) for name in ("side", *column_names)}
        )
    combined_df = stored_df.select("side", *column_names).unionByName(
        delivered_df.select("side", *column_names)
    )
    return (
        _values(combined_df, fields)
        .groupBy("field", "number", "text")
        .agg(*(count_if(col("side") == i).alias(side) for i, side in enumerate(_SIDES)))
        .select(
            lit(table.name).alias("table_name"),
            lit(column_names)[col("field")].alias("column_name"),
            "number",
            "text",
            *_SIDES,
        )
    )


def _values(rows: DataFrame, fields: list[Field]) -> DataFrame:
    """Unpivot ``fields`` into one row per value.

    Each column also gets a placeholder row with a null ``side``, so it is reported even when the
    input is empty.
    """

    def build_value_struct(index: int, field: Field) -> Column:
        is_numeric = isinstance(field.data_type, NumericType)
        return struct(
            lit(index).alias("field"),
            (col(field.name) if is_numeric else lit(None))
            .cast("decimal(12,2)")
            .alias("number"),
            (lit(None) if is_numeric else col(field.name)).cast("string").alias("text"),
        )

    placeholder_df = rows.sparkSession.range(1, numPartitions=1).drop("id")
    padded_df = rows.unionByName(placeholder_df, allowMissingColumns=True)
    return padded_df.select(
        "side",
        inline(
            array(
                *(
                    build_value_struct(*indexed_field)
                    for indexed_field in enumerate(fields)
                )
            )
        ),
    )
