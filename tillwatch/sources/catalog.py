"""Register Spark catalog views for tables whose folders change with every commit.

Each view reads from *file tables*: external tables whose partitions are the folders of one
snapshot. Publishing a snapshot creates new file tables and replaces the view. Every session sees
the change immediately, since Spark caches file listings for tables but not for views. Using a
view also prevents inserts that bypass the manifest.
"""

from collections.abc import Iterator, Sequence
from hashlib import sha256

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillwatch.sources.files import Folder
from tillwatch.sources.patches import patched_table_sql, get_patch_schema

_FILE_TABLE_PREFIX = "_files_"


class CatalogDatabases:
    """The databases that expose one store's tables, each tracked by a folder under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._homes = Folder(spark, path)
        self._owner = _short_hash([self._homes.path])

    def __iter__(self) -> Iterator[str]:
        return iter(self._homes.subfolders())

    def add(self, database: str) -> None:
        """Register a database, creating it if it does not exist."""
        location = self._home(database)
        Folder(self._spark, location).create()
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_sql_string(location)}"
        )

    def names(self, database: str) -> set[str]:
        """Return this store's view names in a database, excluding any another store replaced."""
        if not self._spark.catalog.databaseExists(database):
            return set()
        file_tables = self._find(database, f"_*{_FILE_TABLE_PREFIX}{self._owner}_*")
        return {
            file_table[1:].rpartition(_FILE_TABLE_PREFIX)[0]
            for file_table in file_tables
        }

    def point(
        self,
        database: str,
        name: str,
        schema: StructType,
        key: Sequence[str],
        folders: Sequence[str],
        patch_folders: Sequence[str],
    ) -> None:
        """Create or replace a view over ``folders`` with ``patch_folders`` applied.

        Does nothing if the view is already up to date.
        """
        table_specs = [(schema, folders)] + [
            (get_patch_schema(schema), patch_folders)
        ] * bool(patch_folders)
        file_tables = [
            f"_{name}{_FILE_TABLE_PREFIX}{self._owner}_{_short_hash(paths)}"
            for _, paths in table_specs
        ]
        catalog = self._spark.catalog
        view = f"{database}.{name}"
        comment = (
            catalog.getTable(view).description if catalog.tableExists(view) else None
        )
        previous_tables = (comment or "").split()
        if previous_tables == file_tables:
            return

        qualified_names = [f"{database}.{file_table}" for file_table in file_tables]
        for table, spec in zip(qualified_names, table_specs):
            self._list(table, self._home(database), *spec)
        query = f"SELECT {', '.join(schema.names)} FROM {qualified_names[0]}"
        if patch_folders:
            query = patched_table_sql(*qualified_names, schema.names, key)
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {view} COMMENT '{' '.join(file_tables)}' AS {query}"
        )

        # Retain the previous file tables, which running queries may still need. Dropping an
        # external table does not delete its files.
        retained = {
            *file_tables,
            *(
                file_table
                for file_table in previous_tables
                if self._owner in file_table
            ),
        }
        for file_table in (
            self._find(database, f"_{name}{_FILE_TABLE_PREFIX}*") - retained
        ):
            self._spark.sql(f"DROP TABLE {database}.{file_table}")

    def _list(
        self, table: str, location: str, schema: StructType, paths: Sequence[str]
    ) -> None:
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({schema.toNullable().toDDL()}) USING parquet"
            f" PARTITIONED BY (_folder int) LOCATION {_quote_sql_string(location)}"
        )
        partitions = [
            f"PARTITION (_folder = {i}) LOCATION {_quote_sql_string(path)}"
            for i, path in enumerate(paths)
        ]
        if partitions:
            self._spark.sql(
                f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partitions)}"
            )

    def _find(self, database: str, pattern: str) -> set[str]:
        tables = self._spark.sql(f"SHOW TABLES IN {database} LIKE '{pattern}'")
        return {table.tableName for table in tables.collect()}

    def _home(self, database: str) -> str:
        return f"{self._homes.path}/{database.lower()}"


def _short_hash(values: Sequence[str]) -> str:
    return sha256("\n".join(values).encode()).hexdigest()[:12]


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
