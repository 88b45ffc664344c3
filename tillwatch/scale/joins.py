"""Null-safe joins, and salted joins that distribute hot keys across tasks."""

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, NumericType, StringType

from tillwatch.session import get_shuffle_partitions

# A key with fewer rows than this fits in one task, regardless of its share of the data.
HOT_KEY_ROWS = 20_000
SAMPLE_SHARE = 0.002

_TYPICAL_ROW_BYTES = 50
_MAX_HOT_KEYS = 1_000
# Several salt buckets can hash to one partition, so keep each well below the mean partition size.
_SALT_BUCKETS_PER_PARTITION = 8
_SALT_COL = "_salt"


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def fits_in_one_task(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is small enough that no key needs salting."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes < HOT_KEY_ROWS * _TYPICAL_ROW_BYTES


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Detect hot keys by running ``compute_salt_buckets`` on a sample of the key columns."""
    if fits_in_one_task(rows):
        return {}
    sample = rows.select(*keys).sample(SAMPLE_SHARE, seed=0)
    return compute_salt_buckets(
        sample, keys, lit(1), at_least=HOT_KEY_ROWS * SAMPLE_SHARE
    )


def compute_salt_buckets(
    rows: DataFrame, keys: Sequence[str], weight: Column, at_least: float = 0
) -> dict[int, int]:
    """Map each hot key's hash to a salt bucket count based on its share of the total weight.

    This only affects partitioning, never the join result. The number of keys is capped, so any
    hot key dropped by the cap accounts for less than 0.1% of the total weight.
    """
    top_keys = (
        rows.rollup(xxhash64(*keys))
        .agg(F.sum(weight).alias("weight"))
        .filter(col("weight") >= at_least)
        .orderBy(desc("weight"))
    )
    weights = dict(top_keys.take(_MAX_HOT_KEYS + 1))
    total_weight = weights.pop(None, 0)
    bucket_size = total_weight / (
        _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    )
    return {
        key: ceil(key_weight / bucket_size)
        for key, key_weight in weights.items()
        if key_weight > bucket_size
    }


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    hot: Mapping[int, int] | None = None,
) -> DataFrame:
    """Join to a lookup table with one row per key, salting hot keys to avoid skew.

    A hot key's rows are salted into buckets, and its lookup row is replicated for each bucket.
    Spark's adaptive skew join does not cover this case, since it skips joins where one side comes
    directly from an aggregation on the join key. Replication adds at most eight rows per shuffle
    partition, so the decision to broadcast the lookup is left to Spark's size threshold.

    Args:
        how: "inner", "left", "left_semi" or "left_anti".
        null_safe: Whether null keys match each other.
        hot: The result of ``find_hot_keys``. If omitted, ``rows`` is sampled eagerly, so pass it
            when ``rows`` is expensive to compute and a cheaper DataFrame has the same keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies of a lookup row")
    join = join_null_safe if null_safe else DataFrame.join
    hot = find_hot_keys(rows, keys) if hot is None else hot
    if not hot:
        return join(rows, lookup, list(keys), how)

    key_hash = _hash_join_keys(rows, keys)
    is_hot = key_hash.isin(*hot)
    num_buckets = map_from_arrays(lit(list(hot)), lit(list(hot.values())))[key_hash]
    # Salt on one numeric column to distribute distinct rows, and on the partition ID to distribute
    # duplicates. Unlike a random salt, both are stable across task retries.
    numeric_cols = [f.name for f in rows.schema if isinstance(f.dataType, NumericType)]
    salt_inputs = [name for name in numeric_cols if name not in keys][:1]
    salt = pmod(F.hash(spark_partition_id(), *salt_inputs), num_buckets)
    salted = rows.withColumn(_SALT_COL, when(is_hot, salt).otherwise(0))
    max_salt = when(is_hot, num_buckets - 1).otherwise(0)
    if any(_is_collated(rows.schema[key].dataType) for key in keys):
        # A lookup key can equal a hot key under the collation yet hash differently, so get the
        # maximum salt from ``rows`` instead. This broadcasts only one row per hot key.
        max_salts = (
            rows.filter(is_hot).groupBy(*keys).agg(F.max(max_salt).alias(_SALT_COL))
        )
        lookup = join_null_safe(lookup, broadcast(max_salts), keys, "left")
        max_salt = coalesce(_SALT_COL, lit(0))
    replicated = lookup.withColumn(_SALT_COL, explode(sequence(lit(0), max_salt)))
    return join(salted, replicated, [*keys, _SALT_COL], how).drop(_SALT_COL)


def _hash_join_keys(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys after casting them to their types in ``rows``.

    Equal numbers of different types hash differently, so both sides must use the same types.
    """
    return xxhash64(*(col(key).try_cast(rows.schema[key].dataType) for key in keys))


def _is_collated(key_type: DataType) -> bool:
    """Return whether the type is a collated string, whose equal values can hash differently."""
    return isinstance(key_type, StringType) and key_type != StringType()
