"""Materialize DataFrames to shared storage so they are computed once and survive executor loss."""

import gc
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillwatch.sources.files import ScratchFolder

_scratch_folders: WeakKeyDictionary[DataFrame, ScratchFolder] = WeakKeyDictionary()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a new folder below ``spark.checkpoint.dir`` and read them back.

    This cuts lineage as ``checkpoint()`` does. Being Parquet, it also lets readers skip columns
    and gives Spark a true size on which to base its choice of join.
    """
    spark = rows.sparkSession
    folder = ScratchFolder(spark, "step")
    rows.write.parquet(folder.path, mode="append")
    materialized = spark.read.schema(rows.schema).parquet(folder.path)
    _scratch_folders[materialized] = folder
    return materialized


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the scratch folders of ``materialize`` results, which must not be read again."""
    for df in dfs:
        _scratch_folders.pop(df).remove()


def release_shuffles(spark: SparkSession) -> None:
    """Force garbage collection to free the shuffle files of finished steps before a large one.

    Spark only deletes these files once their plans are garbage collected, which can otherwise
    take half an hour.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize the rows and return them with aggregate metrics observed in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get
