"""Parquet table store with atomic multi-table commits.

A job writes its output to new directories and then adds a versioned JSON manifest that lists the
directories of every table. Readers use the latest manifest, so partial writes from a failed job
are never visible. Files are never modified or deleted. Only one writer at a time is supported.

Tables that are looked up by key are bucketed, so a batch reads only the buckets it needs.
Upserts are written as patches and merged on read. A bucket that accumulates too many patches is
compacted.
"""

import dataclasses
import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_or,
    col,
    collect_set,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillwatch.scale.joins import find_hot_keys, join_lookup
from tillwatch.session import run_concurrently, get_shuffle_partitions
from tillwatch.sources import patches
from tillwatch.sources.catalog import CatalogDatabases
from tillwatch.sources.files import Folder, literal

MOST_PATCHES = 8
MIN_BUCKETS = 16

_MAX_IN_LIST_VALUES = 1_000
_BUCKET_COL = "_bucket"
_POSITION_COL = "_position"
_DESTINATION_COL = "destination"

# Maps each write's output directory to the IDs of its buckets that are still in use.
_Writes = Mapping[str, Sequence[int]]


class MissingTableError(LookupError):
    """Raised when the requested table does not exist in the store."""


def with_sort_position(rows: DataFrame) -> DataFrame:
    """Add a position column so that the store reads sorted rows back in the same order."""
    return rows.withColumn(_POSITION_COL, monotonically_increasing_id())


@dataclasses.dataclass(frozen=True)
class _Layout:
    """A table's schema and storage layout. Without ``bucket_by``, all rows are in bucket 0."""

    schema: dict
    bucket_by: str | None = None
    buckets: int = 1
    hot_keys: Sequence[Sequence[int]] = ()
    folders: _Writes = dataclasses.field(default_factory=dict)
    patches: _Writes = dataclasses.field(default_factory=dict)
    key: Sequence[str] = ()
    changes: int = 0
    logs: Sequence[str] = ()

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)

    def bucket(self) -> Column:
        value = col(self.bucket_by).cast(self.columns[self.bucket_by].dataType)
        return pmod(xxhash64(value), lit(self.buckets))

    def hot(self, keys: Sequence[str]) -> dict[int, int]:
        return dict(self.hot_keys) if list(keys) == [self.bucket_by] else {}

    def only(self, buckets: Collection[int]) -> "_Layout":
        def prune_writes(writes: _Writes) -> _Writes:
            pruned = {
                folder: [n for n in bucket_ids if n in buckets]
                for folder, bucket_ids in writes.items()
            }
            return {
                folder: bucket_ids
                for folder, bucket_ids in pruned.items()
                if bucket_ids
            }

        base_writes = prune_writes(self.folders)
        patch_writes = prune_writes(self.patches)
        return dataclasses.replace(self, folders=base_writes, patches=patch_writes)


class _Snapshot:
    """Read access to the tables in one manifest version.

    Attributes:
        marks: Key-value metadata that jobs commit with their tables, such as progress markers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layouts: Mapping[str, _Layout],
        marks: Mapping,
    ):
        self.spark = spark
        self.path = path
        self.marks: dict[str, int | str] = dict(marks)
        self._layouts = dict(layouts)

    def __contains__(self, name: str) -> bool:
        return name in self._layouts

    def names(self) -> list[str]:
        """Return all table names in sorted order."""
        return sorted(self._layouts)

    def generation(self, name: str) -> int:
        """Return the number of times a table has been dropped or replaced."""
        return self.marks.get(f"{name}.generation", 0)

    def revision(self, name: str) -> str:
        """Return a version string that changes whenever the table's rows may have changed."""
        return f"{self.generation(name)}.{self._layout(name).changes}"

    def read(self, name: str) -> DataFrame:
        """Read a snapshot of a table. Later commits do not affect the returned DataFrame."""
        df = self._read(self._layout(name))
        return (
            df.orderBy(_POSITION_COL).drop(_POSITION_COL)
            if _POSITION_COL in df.columns
            else df
        )

    def read_matching(self, name: str, keys: DataFrame) -> DataFrame:
        """Read the rows that match ``keys``, using a null-safe semi join on all of its columns.

        If the table is bucketed by the first key column, only the matching buckets are read.
        A range filter on that column, or an IN list if there are few values, is also pushed down to
        the scan. Buckets are sorted, so the scan skips Parquet pages that cannot contain the keys.
        """
        layout = self._layout(name)
        first_key = col(keys.columns[0])
        can_prune = layout.bucket_by == keys.columns[0]
        buckets_agg = collect_set(layout.bucket()) if can_prune else lit(None)
        key_stats = F.min(first_key), F.max(first_key), approx_count_distinct(first_key)
        min_key, max_key, distinct_count, has_null, buckets = keys.agg(
            *key_stats, bool_or(first_key.isNull()), buckets_agg
        ).first()
        key_filter = first_key.between(min_key, max_key)
        if can_prune and 1 < distinct_count <= _MAX_IN_LIST_VALUES:
            key_filter = first_key.isin(keys.agg(collect_set(first_key)).first()[0])
        key_filter |= first_key.isNull() & lit(bool(has_null))
        distinct_keys_df = keys.distinct()
        hot_keys = layout.hot(keys.columns)

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            candidates_df = rows.filter(key_filter)
            return join_lookup(
                candidates_df,
                distinct_keys_df,
                keys.columns,
                "left_semi",
                null_safe=True,
                hot=hot_keys,
            )

        return self._read(
            layout.only(set(buckets)) if can_prune else layout, filter_by_keys
        )

    def _read(
        self,
        layout: _Layout,
        row_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read a table and merge its patches, filtering base rows first to reduce the join input."""
        base_df = row_filter(
            self._scan(layout.columns, self._paths(layout, layout.folders))
        )
        if not layout.patches:
            return base_df
        patches_df = self._scan(
            patches.get_patch_schema(layout.columns),
            self._paths(layout, layout.patches),
        )
        unchanged_df = patches.get_unchanged_rows(
            base_df, patches_df, layout.key, layout.hot(layout.key)
        )
        return unchanged_df.unionByName(
            row_filter(patches.get_current_patch_rows(patches_df, layout.key))
        )

    def _layout(self, name: str) -> _Layout:
        if name not in self:
            raise MissingTableError(f"no table {name} in {self.path}")
        return self._layouts[name]

    def _paths(self, layout: _Layout, writes: _Writes) -> list[str]:
        return [
            f"{self.path}/{folder}"
            + (f"/{_BUCKET_COL}={bucket}" if layout.bucket_by else "")
            for folder, buckets in writes.items()
            for bucket in buckets
        ]

    def _scan(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(schema)
        return reader.parquet(*map(literal, paths), recursiveFileLookup=True)


class Transaction(_Snapshot):
    """Pending changes, visible to the transaction's own reads and to other readers after commit.

    Each write returns its rows as read back from storage, so downstream steps do not recompute
    them. Different tables may be written from different threads. ``bucket_by`` names the table's
    lookup column and only takes effect on the write that creates the table.
    """

    def replace(
        self, name: str, rows: DataFrame, bucket_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table with the given rows."""
        self.forget(name)
        return self.append(name, rows, bucket_by)

    def replace_all(
        self,
        tables: Mapping[str, DataFrame],
        bucket_by: Mapping[str, str] | None = None,
    ) -> None:
        """Overwrite several tables concurrently. ``bucket_by`` maps table names to bucket columns."""
        bucket_cols = bucket_by or {}
        write_tasks = (
            partial(self.replace, name, tables[name], bucket_cols.get(name))
            for name in tables
        )
        run_concurrently(self.spark, write_tasks)

    def append(
        self, name: str, rows: DataFrame, bucket_by: str | None = None
    ) -> DataFrame:
        """Append rows to a table, creating it if it does not exist."""
        if name not in self:
            self._layouts[name] = self._lay_out(name, rows, bucket_by)
            return self.read(name)
        layout = self._matching_layout(name, rows.schema)
        if layout.patches:
            return self._patch(
                name, layout, patches.build_append_patch(rows, layout.changes)
            )
        new_writes = self._write(name, rows, layout)
        self._change(name, layout, folders={**layout.folders, **new_writes})
        return self._scan(rows.schema, self._paths(layout, new_writes))

    def append_routed(
        self,
        rows: DataFrame,
        destination: Column,
        tables: Mapping[str, Sequence[str]],
        passthrough_cols: Sequence[str] = (),
    ) -> list[DataFrame]:
        """Append each row to the table named by ``destination``, in a single pass over the input.

        ``tables`` maps each table name to its columns. The returned DataFrames also include
        ``passthrough_cols``, even if those columns are not part of the table.
        """
        output_cols = {
            name: dict.fromkeys([*columns, *passthrough_cols])
            for name, columns in tables.items()
        }
        tables_by_column = {
            column: [name for name, columns in output_cols.items() if column in columns]
            for column in rows.columns
        }
        projections = (
            when(col(_DESTINATION_COL).isin(names), col(column)).alias(column)
            for column, names in tables_by_column.items()
            if names
        )
        routed_df = rows.withColumn(_DESTINATION_COL, destination).select(
            _DESTINATION_COL, *projections
        )
        folder = _new_table_path(next(iter(tables)))
        routed_df.write.parquet(f"{self.path}/{folder}", partitionBy=_DESTINATION_COL)

        def append_partition(name: str) -> DataFrame:
            partition = f"{folder}/{_DESTINATION_COL}={name}"
            schema = rows.select(*output_cols[name]).schema
            new_writes = (
                {partition: [0]} if Folder(self.spark, self.path).has(partition) else {}
            )
            partition_df = self._scan(
                schema, [f"{self.path}/{partition}" for partition in new_writes]
            )
            table_df = partition_df.select(*tables[name])
            layout = self._matching_layout(name, table_df.schema)
            if layout.patches or layout.bucket_by:
                self.append(name, table_df)
            else:
                self._change(name, layout, folders={**layout.folders, **new_writes})
            return partition_df

        return [append_partition(name) for name in tables]

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        removed: DataFrame | None = None,
        bucket_by: str | None = None,
    ) -> DataFrame:
        """Upsert rows, replacing all existing rows with the same key. Key matching is null-safe.

        Existing rows for the keys in ``removed`` are deleted, whether or not ``rows`` has
        replacements. Rows with the same key must have the same value in the bucket column.
        """
        if name not in self:
            return self.append(name, rows, bucket_by)
        layout = self._matching_layout(name, rows.schema)
        if layout.patches and list(layout.key) != list(key):
            raise ValueError(f"{name} is keyed by {layout.key}, not by {key}")
        if removed is not None:
            removed = removed.select(*dict.fromkeys([*key, layout.bucket_by or key[0]]))
        patch_df = patches.build_upsert_patch(rows, removed, layout.changes)
        return self._patch(name, dataclasses.replace(layout, key=key), patch_df)

    def rewrite(self, name: str, bucket_by: str | None = None) -> None:
        """Rewrite a table with its patches merged, preserving its rows, revision and log tables."""
        old_layout = self._layout(name)
        new_layout = self._lay_out(name, self._read(old_layout), bucket_by)
        self._layouts[name] = dataclasses.replace(
            new_layout, changes=old_layout.changes, logs=old_layout.logs
        )

    def tie(self, name: str, *logs: str) -> None:
        """Register a table's log tables, which are dropped whenever it is dropped or replaced."""
        layout = self._layout(name)
        self._layouts[name] = dataclasses.replace(
            layout, logs=sorted({*layout.logs, *logs})
        )

    def keep_as(self, name: str, snapshot_name: str) -> None:
        """Create a zero-copy snapshot of a table under another name."""
        self._layouts[snapshot_name] = self._layout(name)

    def forget(self, *names: str) -> None:
        """Drop these tables and their log tables, if they exist. Data files are not deleted."""
        for name in names:
            if layout := self._layouts.pop(name, None):
                self.marks[f"{name}.generation"] = self.generation(name) + 1
                self.forget(*layout.logs)

    def to_manifest(self) -> str:
        """Serialize the store's state, including pending changes, as a JSON manifest."""
        tables = {
            name: dataclasses.asdict(layout) for name, layout in self._layouts.items()
        }
        return json.dumps({"marks": self.marks, "tables": tables})

    def _lay_out(self, name: str, rows: DataFrame, bucket_by: str | None) -> _Layout:
        num_buckets = (
            max(MIN_BUCKETS, get_shuffle_partitions(self.spark)) if bucket_by else 1
        )
        layout = _Layout(rows.schema.jsonValue(), bucket_by, num_buckets)
        layout = dataclasses.replace(layout, folders=self._write(name, rows, layout))
        hot_keys = find_hot_keys(self._read(layout), [bucket_by]) if bucket_by else {}
        return dataclasses.replace(layout, hot_keys=list(hot_keys.items()))

    def _patch(self, name: str, layout: _Layout, patch_df: DataFrame) -> DataFrame:
        new_writes = self._write(name, patch_df, layout)
        self._change(name, layout, patches={**layout.patches, **new_writes})
        return patches.get_added_rows(
            self._scan(patch_df.schema, self._paths(layout, new_writes))
        )

    def _change(self, name: str, layout: _Layout, **writes: _Writes) -> None:
        """Record a write in the table's layout and compact any buckets that are too fragmented."""
        layout = dataclasses.replace(layout, changes=layout.changes + 1, **writes)
        bucket_lists = [*layout.folders.values(), *layout.patches.values()]
        writes_per_bucket = Counter(
            bucket for buckets in bucket_lists for bucket in buckets
        )
        fragmented_buckets = {
            bucket
            for bucket, count in writes_per_bucket.items()
            if count > 1 + MOST_PATCHES
        }
        # Append-only tables that are always scanned in full would not benefit from compaction.
        if fragmented_buckets and (layout.patches or layout.bucket_by):
            compacted_writes = self._write(
                name, self._read(layout.only(fragmented_buckets)), layout
            )
            layout = layout.only(writes_per_bucket.keys() - fragmented_buckets)
            layout = dataclasses.replace(
                layout, folders={**layout.folders, **compacted_writes}
            )
        self._layouts[name] = layout

    def _matching_layout(self, name: str, schema: StructType) -> _Layout:
        layout = self._layouts.get(name) or _Layout(schema.jsonValue())
        stored_schema = layout.columns
        if {f.simpleString() for f in stored_schema} != {
            f.simpleString() for f in schema
        }:
            raise ValueError(
                f"{name} holds {stored_schema.simpleString()}, not {schema.simpleString()}"
            )
        return layout

    def _write(self, name: str, rows: DataFrame, layout: _Layout) -> _Writes:
        folder = _new_table_path(name)
        path = f"{self.path}/{folder}"
        if not layout.bucket_by:
            rows.write.parquet(path)
            return {folder: [0]}
        # Unlike repartition, rebalance splits a bucket skewed by a hot key across multiple tasks.
        rebalanced_df = rows.withColumn(_BUCKET_COL, layout.bucket()).hint(
            "rebalance", _BUCKET_COL
        )
        sorted_df = rebalanced_df.sortWithinPartitions(_BUCKET_COL, layout.bucket_by)
        sorted_df.write.parquet(path, partitionBy=_BUCKET_COL)
        bucket_dirs = Folder(self.spark, path).subfolders()
        return {
            folder: sorted(
                int(bucket_dir.removeprefix(f"{_BUCKET_COL}="))
                for bucket_dir in bucket_dirs
            )
        }


class Store(_Snapshot):
    """The tables under one directory, as of the latest commit this instance has made or loaded."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, Folder(spark, path).path, layouts={}, marks={})
        self._manifests = Folder(spark, f"{self.path}/_manifests")
        self.databases = CatalogDatabases(spark, f"{self.path}/_databases")
        self._version = 0
        self.refresh()

    def refresh(self) -> None:
        """Load the latest manifest to pick up commits from other jobs."""
        # Versions are consecutive, so an exponential search finds the latest without a full listing.
        latest_version, step = self._version, 1
        while step:
            if self._manifests.has(_manifest_name(latest_version + step)):
                latest_version = latest_version + step
                step = step * 2
            else:
                step //= 2
        if latest_version > self._version:
            manifest = json.loads(
                self._manifests.read_text(_manifest_name(latest_version))
            )
            self._layouts = {
                name: _Layout(**entry) for name, entry in manifest["tables"].items()
            }
            self.marks, self._version = manifest["marks"], latest_version

    @contextmanager
    def commit(self) -> Iterator[Transaction]:
        """Open a transaction and commit it atomically when the block exits, unless the block raises.

        After the commit, existing catalog entries for the changed tables are pointed at the new data.
        """
        self.refresh()
        version = self._version + 1
        previous_layouts = self._layouts
        txn = Transaction(self.spark, self.path, previous_layouts, self.marks)
        yield txn
        self._manifests.create_text(_manifest_name(version), txn.to_manifest())
        self.refresh()
        changed_tables = {
            name
            for name, layout in self._layouts.items()
            if layout != previous_layouts.get(name)
        }
        for database in self.databases:
            for name in changed_tables & self.databases.names(database):
                self.expose(name, database)

    def expose(self, name: str, database: str) -> None:
        """Register a table for SQL as ``<database>.<name>``, in one of the store's ``databases``."""
        layout = self._layout(name)
        base_paths, patch_paths = (
            self._paths(layout, writes) for writes in (layout.folders, layout.patches)
        )
        self.databases.point(
            database, name, layout.columns, layout.key, base_paths, patch_paths
        )

    def seed(self, name: str, rows: DataFrame, bucket_by: str | None = None) -> None:
        """Initialize a table with the given rows if it does not already exist."""
        self.refresh()
        if name not in self:
            with self.commit() as txn:
                txn.replace(name, rows, bucket_by)

    def ensure_buckets(self, name: str, column: str) -> None:
        """Bucket a table by ``column`` if it is not already bucketed by it."""
        self.refresh()
        if self._layout(name).bucket_by != column:
            with self.commit() as txn:
                txn.rewrite(name, column)

    def compact(self, name: str) -> None:
        """Rewrite a table as one unbucketed Parquet directory, merging its appends and upserts."""
        with self.commit() as txn:
            txn.rewrite(name)

    def location(self, name: str) -> str:
        """Return the path of a table stored as one plain Parquet directory, for external tools."""
        layout = self._layout(name)
        if layout.patches or layout.bucket_by or len(layout.folders) != 1:
            raise ValueError(f"{name} is not in one folder; compact it first")
        return self._paths(layout, layout.folders)[0]

    def live_folders(self) -> set[str]:
        """Return the data directories used by current tables, which retention jobs must not delete."""
        return {
            path
            for layout in self._layouts.values()
            for path in self._paths(layout, {**layout.folders, **layout.patches})
        }


def _new_table_path(table: str) -> str:
    return f"{table}/{uuid.uuid4().hex}"


def _manifest_name(version: int) -> str:
    return f"{version:012d}.json"
