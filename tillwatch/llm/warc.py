"""Write web pages to WARC archives with payload deduplication, and read the archives back."""

import io
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    length,
    lit,
    sha1,
    struct,
    translate,
    unhex,
    unix_seconds,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.llm import task_files
from tillwatch.llm.batches import map_batches, slice_by_bytes, sanitize_text
from tillwatch.llm.warc_records import format_record, parse_records
from tillwatch.scale.joins import join_lookup, compute_salt_buckets
from tillwatch.scale.lineage import materialize
from tillwatch.sources.files import Folder

DEFAULT_ARCHIVE_BYTES = 1 << 30
DEFAULT_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)

_BATCH_BYTES = 1 << 22
_CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    time_column: str | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = DEFAULT_ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a shared folder.

    Among rows with identical payloads, the one with the largest id becomes a response record and
    the rest become revisit records that refer to it. Null ids sort lowest, and rows tied for the
    largest id are all responses. Null html is written as an empty payload. A null or empty URL
    reads back as null, and spaces and control characters in URLs are percent-encoded. The write
    fails if the folder already contains committed output.

    Args:
        time_column: Column with each page's capture time. If omitted or null, the record is
            dated ``DEFAULT_CAPTURE_TIME``.
        min_revisit_bytes: Payloads smaller than this are never deduplicated.
        archive_bytes: A task rolls over to a new archive after writing this many bytes.
    """
    folder = task_files.prepare_output_folder(pages.sparkSession, path)
    root = folder.path
    payload = sanitize_text("html").cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        _format_warc_date(time_column).alias("date"),
        payload.alias("payload"),
        length(payload).alias("payload_bytes"),
        unhex(sha1(payload)).alias("sha1"),
        # Add a second hash because SHA-1 collisions can be crafted.
        xxhash64(payload).alias("second_hash"),
    )
    dedup_keys = ["sha1", "second_hash"]
    originals = materialize(
        hashed_pages.where(col("payload_bytes") >= min_revisit_bytes)
        .groupBy(dedup_keys)
        .agg(
            F.max(struct("page_id", "url", "date")).alias("original"),
            count("*").alias("n"),
        )
        .where(col("n") > 1)
    )
    salt_buckets = compute_salt_buckets(originals, dedup_keys, col("n"))
    joined = join_lookup(
        hashed_pages, originals.drop("n"), dedup_keys, hot=salt_buckets
    )
    is_revisit = ~col("original.page_id").eqNullSafe(col("page_id"))
    records = joined.withColumn("original", when(is_revisit, col("original")))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            batch[part].to_pylist()
            for batch in batches
            for part in slice_by_bytes(batch["payload"])
        )
        gzip_members = map(format_record, chain.from_iterable(parts))
        for index, archive in enumerate(
            task_files.split_stream_by_weight(gzip_members, len, archive_bytes)
        ):
            prefix = f"pages-{TaskContext.get().partitionId():07}-{index:05}"
            file_name = task_files.write_file_atomically(
                root, prefix, ".warc.gz", archive
            )
            yield pa.record_batch({"file": [file_name]})

    task_files.commit_manifest(
        map_batches(records, write_partition, "file string"), folder
    )


def read_archives(
    spark: SparkSession, path: str, *, payloads: bool = False
) -> DataFrame:
    """Read ``write_archives`` output as one row per record, with its location in its ``file``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, even for a revisit record,
    where ``refers_to`` is the id of the page that stores it. Stored payloads are verified against
    their digests and, if ``payloads`` is true, returned in a ``payload`` column.
    """
    folder = Folder(spark, path)
    root = folder.path
    schema = (
        _CAPTURE_SCHEMA.append(pa.field("payload", pa.binary()))
        if payloads
        else _CAPTURE_SCHEMA
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name in chain.from_iterable(
            batch["file"].to_pylist() for batch in batches
        ):
            with io.BufferedReader(
                task_files.open_file(f"{root}/{file_name}"), 1 << 20
            ) as stream:
                captures = (
                    {**capture, "file": file_name} for capture in parse_records(stream)
                )
                for chunk in task_files.split_stream_by_weight(
                    captures, _estimate_memory_bytes, _BATCH_BYTES
                ):
                    yield pa.RecordBatch.from_pylist(list(chunk), schema)

    manifest = task_files.read_manifest(spark, folder)
    captures = map_batches(manifest, read_partition, from_arrow_schema(schema).toDDL())
    return captures.withColumn("captured_at", col("date").cast("timestamp")).drop(
        "date"
    )


def read_record(path: str, offset: int) -> dict:
    """Read a single record from an archive at a byte ``offset``, such as one from an index."""
    with task_files.open_file(path) as stream:
        stream.seek(offset)
        return next(parse_records(stream))


def _format_warc_date(time_column: str | None) -> Column:
    raw_time = col(time_column) if time_column else lit(None)
    capture_time = coalesce(raw_time.cast("timestamp"), lit(DEFAULT_CAPTURE_TIME))
    # Adding seconds to a TIMESTAMP_NTZ epoch gives UTC regardless of the session time zone.
    since_epoch = unix_seconds(capture_time) * expr("INTERVAL 1 SECOND")
    utc_string = (expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch).cast("string")
    return concat(translate(utc_string, " ", "T"), lit("Z"))


def _estimate_memory_bytes(capture: dict) -> int:
    return capture["length"] + len(capture["payload"] or b"")
