"""Collapse duplicate rows into one row with a count, and expand them again without task skew."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
)

from tillwatch.session import get_shuffle_partitions

DUPLICATE_COUNT_COL = "copies"


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows, each with its occurrence count in ``DUPLICATE_COUNT_COL``."""
    return df.groupBy(*df.columns).agg(count("*").alias(DUPLICATE_COUNT_COL))


def expand_duplicates(collapsed: DataFrame, chunk_rows: int = 10_000) -> DataFrame:
    """Repeat each row ``DUPLICATE_COUNT_COL`` times, splitting large counts across tasks."""
    row_count = col(DUPLICATE_COUNT_COL)
    chunk_start = col("_start")
    chunks = collapsed.filter(row_count > 0).withColumn(
        "_start", explode(sequence(lit(0), row_count - 1, lit(chunk_rows)))
    )
    # Set the partition count explicitly, or AQE would coalesce partitions that are still small
    # before the explode.
    repartitioned = chunks.repartition(
        get_shuffle_partitions(collapsed.sparkSession), *chunks.columns
    )
    chunk_size = least(row_count - chunk_start, lit(chunk_rows)).cast("int")
    expanded = repartitioned.withColumn(
        "_copy", explode(array_repeat(lit(True), chunk_size))
    )
    return expanded.drop(DUPLICATE_COUNT_COL, "_start", "_copy")
