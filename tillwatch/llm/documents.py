"""Build document join keys and join per-document results back to the source rows."""

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, struct, xxhash64

from tillwatch.llm.batches import sanitize_text
from tillwatch.scale.lineage import materialize

DOCUMENT_KEY = "document"


def document_key() -> Column:
    """Return a composite join key of document id and text hash that sorts by id, nulls last.

    The key is never null, so results can be joined back to rows with a null or duplicate id.
    """
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        xxhash64(sanitize_text()).alias("text_hash"),
    ).alias(DOCUMENT_KEY)


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(docs_df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, replacing any column of the same name."""
    struct_col = temp_column_name()
    return _flatten_struct(docs_df.withColumn(struct_col, struct_expr), struct_col)


def left_join_by_document(docs_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left join ``results_df``, which must have at most one row per ``DOCUMENT_KEY``."""
    key_col = temp_column_name()
    result_col = temp_column_name()
    result_struct = struct(*results_df.drop(DOCUMENT_KEY).columns)
    # Materialize the lookup so that Spark knows its size and can split the join on a skewed key.
    lookup_df = materialize(
        results_df.select(
            col(DOCUMENT_KEY).alias(key_col), result_struct.alias(result_col)
        )
    )
    return _flatten_struct(
        docs_df.withColumn(key_col, document_key())
        .join(lookup_df, key_col, "left")
        .drop(key_col),
        result_col,
    )


def exclude_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop the rows whose ``DOCUMENT_KEY`` appears in ``excluded_df``, using an anti join."""
    key_col = temp_column_name()
    keys_df = materialize(
        excluded_df.select(col(DOCUMENT_KEY).alias(key_col)).distinct()
    )
    return (
        docs_df.withColumn(key_col, document_key())
        .join(keys_df, key_col, "left_anti")
        .drop(key_col)
    )


def select_distinct_documents(docs_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return the rows whose ``DOCUMENT_KEY`` appears in ``selected_df``, deduplicated by key."""
    key_col = temp_column_name()
    rank_col = temp_column_name()
    # Join on a string: Spark casts struct join keys and would reshuffle the texts for the window.
    keys_df = materialize(
        selected_df.select(col(DOCUMENT_KEY).cast("string").alias(key_col))
    )
    dedup_window = Window.partitionBy(key_col).orderBy(key_col)
    keyed_df = docs_df.withColumn(key_col, document_key().cast("string"))
    # The window shuffles the texts anyway, so broadcasting the keys would only add driver load.
    matched_df = keyed_df.join(keys_df.hint("merge"), key_col, "left_semi")
    deduped_df = matched_df.withColumn(
        rank_col, row_number().over(dedup_window)
    ).filter(col(rank_col) == 1)
    return deduped_df.drop(key_col, rank_col)


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    field_names = df.schema[struct_col].dataType.names
    return df.withColumns(
        {field: col(struct_col)[field] for field in field_names}
    ).drop(struct_col)
