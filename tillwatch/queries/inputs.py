"""Shared helpers for opening the layers and the store used by the queries."""

from pyspark.sql import SparkSession

from tillwatch.plans.layers import Layers
from tillwatch.session import new_scratch_path
from tillwatch.sources.store import Store
from tillwatch.sources.tables import read_bronze


def open_layers(spark: SparkSession, data_dir: str) -> Layers:
    """Return the silver and gold layers built on the bronze tables in ``data_dir``."""
    return Layers(read_bronze(spark, data_dir))


def open_store(spark: SparkSession, store_dir: str | None) -> Store:
    """The store in ``store_dir``, or a new one below ``spark.checkpoint.dir``."""
    return Store(spark, store_dir or new_scratch_path(spark, "store"))
