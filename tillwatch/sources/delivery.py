"""Read a CSV delivery as raw text lines with their source file name and position.

A delivery folder holds each table in one of two formats, or split across both:

* text files named ``orders.csv`` or ``orders_<anything>.csv``, optionally gzipped, with LF or
  CRLF line endings;
* a line archive ``orders_csv.parquet`` with one row per text line, in the columns ``file_name``,
  ``line_no`` and ``raw_line``.

Both produce ``file_name``, ``position`` and ``raw_line``. ``position`` orders the lines of a file
and is 1 for its header. It equals the line number, except that it skips ahead at each input split
of a large text file: consecutive numbering across splits would require a second pass over the file.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pandas_udf,
    replace,
    substring,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from tillwatch.scale.joins import join_lookup
from tillwatch.schemas import Table
from tillwatch.sources.files import Folder, literal
from tillwatch.sources.tables import FILES_PER_BATCH, stream_parquet

_ARCHIVE_SCHEMA = "file_name string, line_no bigint, raw_line string"


def read_lines(
    spark: SparkSession, folder: str, table: Table, loaded: DataFrame | None = None
) -> DataFrame:
    """Read all lines of a table's files in the delivery folder, including headers and empty lines.

    Files whose ``file_name`` is in ``loaded`` are skipped. Skipped text files are never opened.

    Raises:
        FileNotFoundError: If the table has no files. A missing delivery must not be mistaken for
            an empty one.
        ValueError: If a file exists both as text and in the archive, and would be counted twice.
    """
    delivery = Folder(spark, folder)
    archive_lines, files = _find_files(spark, delivery, table)
    if archive_lines is None and not files:
        raise FileNotFoundError(
            f"no file like {_csv_file_glob(table)} in {delivery.path}"
        )
    if loaded is not None and files:
        file_names = spark.createDataFrame(pa.table({"file_name": list(files)}))
        new_files = file_names.join(loaded, "file_name", "left_anti").collect()
        files = {name: files[name] for (name,) in new_files}
    if loaded is not None and archive_lines is not None:
        archive_lines = _exclude_loaded_files(archive_lines, loaded.select("file_name"))
    if archive_lines is not None and not files:
        return archive_lines
    lines = _add_source_metadata(
        spark.read.text([literal(path) for path in files.values()], lineSep="\n")
    )
    return lines if archive_lines is None else lines.unionByName(archive_lines)


def stream_lines(
    spark: SparkSession,
    folder: str,
    table: Table,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Streaming version of ``read_lines`` that picks up files in both formats as they arrive."""

    def new_reader() -> DataStreamReader:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)

    delivery = Folder(spark, folder)
    _find_files(spark, delivery, table)
    archive_stream = stream_parquet(
        new_reader().schema(_ARCHIVE_SCHEMA), delivery, _archive_file_name(table)
    )
    text_stream = new_reader().text(
        f"{literal(folder)}/{_csv_file_glob(table)}", lineSep="\n"
    )
    return _archive_to_lines(archive_stream).unionByName(
        _add_source_metadata(text_stream)
    )


def _find_files(
    spark: SparkSession, delivery: Folder, table: Table
) -> tuple[DataFrame | None, dict[str, str]]:
    """Return the archive's lines (None if there is no archive) and the text file paths by name."""
    files = {
        path.rpartition("/")[2]: path for path in delivery.find(_csv_file_glob(table))
    }
    if not delivery.has(_archive_file_name(table)):
        return None, files
    path = f"{delivery.path}/{_archive_file_name(table)}"
    archive = spark.read.schema(_ARCHIVE_SCHEMA).parquet(literal(path))
    if files and (duplicate := archive.where(col("file_name").isin(*files)).first()):
        raise ValueError(
            f"{duplicate.file_name} was delivered both as a file and in {path}"
        )
    return _archive_to_lines(archive), files


def _exclude_loaded_files(archive_lines: DataFrame, loaded: DataFrame) -> DataFrame:
    """Filter out the lines of files that are already loaded.

    The min/max range of the new file names is pushed down so the scan can skip older files' text.
    """
    file_name = col("file_name")
    new_files = (
        archive_lines.select(file_name)
        .distinct()
        .join(loaded, "file_name", "left_anti")
    )
    in_range = archive_lines.where(
        file_name.between(*new_files.agg(F.min(file_name), F.max(file_name)).first())
    )
    return join_lookup(in_range, loaded, ["file_name"], "left_anti")


def _archive_file_name(table: Table) -> str:
    return f"{table.name}_csv.parquet"


def _csv_file_glob(table: Table) -> str:
    return f"{{{table.name},{table.name}_*}}.{{csv,csv.gz}}"


def _archive_to_lines(archive: DataFrame) -> DataFrame:
    return archive.select("file_name", col("line_no").alias("position"), "raw_line")


def _add_source_metadata(text_df: DataFrame) -> DataFrame:
    split_start = col("_metadata.file_block_start")
    row_in_split = _row_number_within_runs(xxhash64("_metadata.file_path", split_start))
    # Spark URL-encodes the file name but leaves plus signs as is, so escape them before decoding.
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    # Strip the trailing CR at the byte level so that invalid UTF-8 can still be detected.
    line = col("value")
    stripped_line = substring(line.cast("binary"), 1, octet_length(line) - 1).cast(
        "string"
    )
    return text_df.select(
        file_name.alias("file_name"),
        # At most n + 1 lines start in a split of n bytes, so doubling the offset prevents overlap
        # with the positions of earlier splits.
        (split_start * 2 + row_in_split).alias("position"),
        when(line.endswith("\r"), stripped_line).otherwise(line).alias("raw_line"),
    )


def _row_number_within_runs(run_key: Column) -> Column:
    """Number each task's rows in read order, restarting at 1 whenever ``run_key`` changes.

    A window function would shuffle all the text. This UDF only sends the keys to the Python worker.
    """

    # Nested so that it is pickled by value and executors do not need to import this module.
    @pandas_udf("long")
    def assign_row_numbers(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        last_key, last_row_number = None, 0
        for batch in batches:
            keys = batch.to_numpy()
            index = np.arange(len(batch))
            is_run_start = np.append(keys[:1] != last_key, keys[1:] != keys[:-1])
            row_numbers = (
                index
                + 1
                - np.maximum.accumulate(np.where(is_run_start, index, -last_row_number))
            )
            if len(batch):
                last_key = keys[-1]
                last_row_number = row_numbers[-1]
            yield pd.Series(row_numbers)

    return assign_row_numbers.asNondeterministic()(run_key)
