"""Read the billing tables from a directory that stores each one as ``<name>.parquet``."""

from collections.abc import Callable, Iterator
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collate
from pyspark.sql.streaming import DataStreamReader

from tillwatch.schemas import (
    BRONZE_TABLES,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Table,
)
from tillwatch.sources.files import Folder, literal

# Cap the files per micro-batch so that a restart during a backlog reprocesses at most one batch.
FILES_PER_BATCH = 5_000


class Bronze:
    """The four bronze tables as ingested: typed, but not cleaned or deduplicated.

    ``read_fn`` is called lazily on first access, so only the tables a job uses need to exist.
    """

    def __init__(self, read_fn: Callable[[Table], DataFrame]):
        self._read = cache(read_fn)

    def __iter__(self) -> Iterator[tuple[Table, DataFrame]]:
        return ((table, self._read(table)) for table in BRONZE_TABLES)

    def __getitem__(self, table: Table) -> DataFrame:
        return self._read(table)

    def collated(self, collation: str = "UNICODE_CI_AI") -> "Bronze":
        """Return the tables with string columns compared by a Spark collation, not by code point.

        The default collation makes all downstream grouping case- and accent-insensitive.
        """

        def read_collated(table: Table) -> DataFrame:
            string_cols = [field.name for field in table.fields if field.max_length]
            collated_cols = {name: collate(name, collation) for name in string_cols}
            return self._read(table).withColumns(collated_cols)

        return Bronze(read_collated)

    @property
    def orders(self) -> DataFrame:
        return self._read(ORDERS)

    @property
    def order_items(self) -> DataFrame:
        return self._read(ORDER_ITEMS)

    @property
    def products(self) -> DataFrame:
        return self._read(PRODUCTS)

    @property
    def customers(self) -> DataFrame:
        return self._read(CUSTOMERS)


def read_table(spark: SparkSession, base_path: str, table: Table) -> DataFrame:
    """Read a table with its declared schema from a single Parquet file or a directory of files."""
    path = literal(f"{base_path}/{_file_name(table)}")
    return spark.read.schema(table.schema).parquet(path).select(*table.columns)


def read_bronze(spark: SparkSession, base_path: str) -> Bronze:
    """Return the bronze tables stored under ``base_path``."""
    return Bronze(lambda table: read_table(spark, base_path, table))


def stream_table(
    spark: SparkSession,
    base_path: str,
    table: Table,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream, processing existing files first and then new files as they arrive."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch).schema(
        table.schema
    )
    folder = Folder(spark, base_path)
    name = _file_name(table)
    if not folder.has(name):
        raise FileNotFoundError(f"no {name} in {folder.path}")
    return stream_parquet(reader, folder, name).select(*table.columns)


def stream_parquet(reader: DataStreamReader, folder: Folder, name: str) -> DataFrame:
    """Stream a directory (partitioned or not) or a single file, which Spark only accepts as a glob."""
    if folder.has_folder(name):
        reader = reader.option("basePath", f"{folder.path}/{name}")
    return reader.parquet(f"{literal(folder.path)}/{{{name}}}")


def _file_name(table: Table) -> str:
    return f"{table.bronze_name if table in BRONZE_TABLES else table.name}.parquet"
