"""Build numbered patches (appends, upserts and deletes) for a keyed table and merge them on read."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from tillwatch.scale.joins import join_lookup, join_null_safe

_PATCH_NUMBER_COL = "_patch"
# The operation that a patch row applies to earlier rows with the same key.
_ACTION_COL = "_action"
_APPEND = "append"
_REPLACE = "replace"
_REMOVE = "remove"


def get_patch_schema(table_schema: StructType) -> StructType:
    """Return the table schema extended with the patch metadata columns."""
    return (
        StructType(list(table_schema))
        .add(_ACTION_COL, "string")
        .add(_PATCH_NUMBER_COL, "integer")
    )


def build_append_patch(df: DataFrame, patch_number: int) -> DataFrame:
    """Build a patch that appends rows without replacing existing rows with the same key."""
    return _add_patch_metadata(df, _APPEND, patch_number)


def build_upsert_patch(
    df: DataFrame, deletes_df: DataFrame | None, patch_number: int
) -> DataFrame:
    """Build a patch that upserts the rows in ``df`` and deletes the keys in ``deletes_df``."""
    patch_df = _add_patch_metadata(df, _REPLACE, patch_number)
    if deletes_df is None:
        return patch_df
    return patch_df.unionByName(
        _add_patch_metadata(deletes_df, _REMOVE, patch_number), allowMissingColumns=True
    )


def get_added_rows(patches_df: DataFrame) -> DataFrame:
    """Return all appended and upserted rows, including those superseded by later patches."""
    return patches_df.filter(col(_ACTION_COL) != _REMOVE).drop(
        _ACTION_COL, _PATCH_NUMBER_COL
    )


def get_unchanged_rows(
    base_df: DataFrame,
    patches_df: DataFrame,
    key_cols: Sequence[str],
    hot_keys: Mapping[int, int],
) -> DataFrame:
    """Return the base rows that no patch replaces or deletes."""
    return join_lookup(
        base_df,
        _get_latest_overrides(patches_df, key_cols),
        key_cols,
        "left_anti",
        null_safe=True,
        hot=hot_keys,
    )


def get_current_patch_rows(patches_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the appended and upserted rows that no later patch replaces or deletes."""
    is_current = col(_PATCH_NUMBER_COL) >= coalesce("_last", lit(0))
    joined_df = join_null_safe(
        patches_df, _get_latest_overrides(patches_df, key_cols), key_cols, "left"
    )
    return get_added_rows(joined_df.filter(is_current).drop("_last"))


def patched_table_sql(
    base_table: str, patch_table: str, columns: Sequence[str], key_cols: Sequence[str]
) -> str:
    """Return view SQL that unions ``get_unchanged_rows`` and ``get_current_patch_rows`` over two catalog tables."""
    select_list = ", ".join(columns)
    key_list = ", ".join(key_cols)
    anti_join_sql = f"""
        ANTI JOIN (
            SELECT {key_list}, max({_PATCH_NUMBER_COL}) AS _last FROM {patch_table}
            WHERE {_ACTION_COL} != '{_APPEND}' GROUP BY {key_list}
        ) AS later ON {" AND ".join(f"own.{column} <=> later.{column}" for column in key_cols)}
    """
    return f"""
        SELECT {select_list} FROM {base_table} AS own {anti_join_sql}
        UNION ALL
        SELECT {select_list} FROM {patch_table} AS own {anti_join_sql} AND own.{_PATCH_NUMBER_COL} < later._last
        WHERE {_ACTION_COL} != '{_REMOVE}'
    """


def _add_patch_metadata(df: DataFrame, action: str, patch_number: int) -> DataFrame:
    return df.withColumns(
        {_ACTION_COL: lit(action), _PATCH_NUMBER_COL: lit(patch_number)}
    )


def _get_latest_overrides(patches_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    overrides_df = patches_df.filter(col(_ACTION_COL) != _APPEND)
    return overrides_df.groupBy(*key_cols).agg(F.max(_PATCH_NUMBER_COL).alias("_last"))
