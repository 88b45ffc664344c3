"""Register the stored bronze tables and their derived views in the Spark catalog."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tillwatch.plans.layers import VIEW_NAMES
from tillwatch.plans.views import build_gold_view_sql, build_silver_view_sql
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy
from tillwatch.schemas import BRONZE_TABLES, Table
from tillwatch.session import run_concurrently
from tillwatch.sources.store import Store
from tillwatch.sources.tables import Bronze

TABLE_NAMES = tuple(table.bronze_name for table in BRONZE_TABLES)
PUBLISHED_NAMES = (*TABLE_NAMES, *VIEW_NAMES)


class Database:
    """A catalog database whose four bronze tables are backed by a store.

    All fourteen tables and views are registered in the catalog, so any session sharing it can query
    them as ``<database>.<name>``. They reflect each commit to the store. The data persists
    independently of the catalog; use ``attach`` to register it in another one.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        policy: AuditPolicy = DEFAULT_POLICY,
        analysis_date: date | None = None,
    ):
        if not (name.isascii() and name.isidentifier()):
            raise ValueError(f"not a database name: {name!r}")
        self.name = name
        self.store = store
        self._spark = store.spark
        self._policy = policy
        self._analysis_date = analysis_date

    def publish(self, bronze: Bronze) -> None:
        """Overwrite the stored bronze tables and register the tables and views in the catalog."""
        with self.store.commit() as txn:
            txn.replace_all({table.bronze_name: df for table, df in bronze})
        self.attach()

    def publish_missing(self, bronze: Bronze, bucketed: Sequence[Table] = ()) -> None:
        """Write only the tables missing from the store, and restore missing catalog entries.

        Tables in ``bucketed`` are bucketed by key on write, so jobs that do key lookups on them
        do not have to rewrite them first.
        """
        self.store.refresh()
        if missing := [
            table for table in BRONZE_TABLES if table.bronze_name not in self.store
        ]:
            with self.store.commit() as txn:
                txn.replace_all(
                    {table.bronze_name: bronze[table] for table in missing},
                    bucket_by={table.bronze_name: table.key for table in bucketed},
                )
        self.restore()

    def attach(self) -> None:
        """Create the database if needed and register its tables and views.

        The views use this instance's policy and analysis date.
        """
        self.store.refresh()
        self.store.databases.add(self.name)
        self._expose_tables()
        for layer in (
            build_silver_view_sql(self.name, self._policy),
            build_gold_view_sql(self.name, self._policy, self._analysis_date),
        ):
            run_concurrently(
                self._spark, (partial(self._define, *view) for view in layer.items())
            )

    def restore(self) -> None:
        """Call ``attach`` unless the views are already registered. Does not modify the store."""
        views = (f"{self.name}.{view}" for view in VIEW_NAMES)
        has_tables = self.store.databases.names(self.name) >= set(TABLE_NAMES)
        if has_tables and all(map(self._spark.catalog.tableExists, views)):
            # A job may have committed under another catalog, or stopped before updating this one.
            self.store.refresh()
            self._expose_tables()
        else:
            self.attach()

    def read(self, name: str) -> DataFrame:
        """Read a published table or view, including the latest changes to the stored tables."""
        if name not in PUBLISHED_NAMES:
            raise KeyError(f"{name} is none of {', '.join(PUBLISHED_NAMES)}")
        self.restore()
        return self._spark.table(f"{self.name}.{name}")

    def row_counts(self) -> DataFrame:
        """Return the row count of each published table and view."""
        count_queries = (
            f"SELECT '{name}' AS object_name, count(*) AS row_count FROM {self.name}.{name}"
            for name in PUBLISHED_NAMES
        )
        return self._spark.sql(" UNION ALL ".join(count_queries))

    def _expose_tables(self) -> None:
        tasks = (partial(self.store.expose, table, self.name) for table in TABLE_NAMES)
        run_concurrently(self._spark, tasks)

    def _define(self, view: str, query: str) -> None:
        self._spark.sql(f"CREATE OR REPLACE VIEW {self.name}.{view} AS {query}")
