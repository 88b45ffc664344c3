"""Helpers for building small test tables and comparing results with DuckDB."""

import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from math import floor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tillwatch.schemas import BRONZE_TABLES, ORDER_CHANGES
from tillwatch.sources.tables import Bronze

LINE_ARCHIVE_SCHEMA = pa.schema(
    {"file_name": pa.string(), "line_no": pa.int64(), "raw_line": pa.string()}
)
SCHEMAS = {
    **{table.bronze_name: to_arrow_schema(table.schema) for table in BRONZE_TABLES},
    **{f"{table.name}_csv": LINE_ARCHIVE_SCHEMA for table in BRONZE_TABLES},
    ORDER_CHANGES.name: to_arrow_schema(ORDER_CHANGES.schema),
}


def get_sample_data_dir(scale_factor):
    """Return the sample data directory for a scale factor, such as "sf0.01"."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", returncode=4
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def create_arrow_table(table_name, rows):
    """Create an Arrow table from dicts, using the named table's schema.

    Missing columns are null. Decimals, dates and timestamps may be given as strings.
    """
    schema = SCHEMAS[table_name]

    def cast_value(value, data_type):
        if value is not None and pa.types.is_decimal(data_type):
            return Decimal(value)
        if isinstance(value, str) and pa.types.is_temporal(data_type):
            return (date if pa.types.is_date(data_type) else datetime).fromisoformat(
                value
            )
        return value

    typed_rows = [
        {k: cast_value(v, schema.field(k).type) for k, v in row.items()} for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def create_bronze_layer(spark, **tables):
    """Create a bronze layer from row lists keyed by table name (``orders``, ``order_items``, etc.)."""
    return Bronze(
        lambda table: spark.createDataFrame(
            create_arrow_table(table.bronze_name, tables.get(table.name, [])),
            table.schema,
        )
    )


def create_raw_lines_df(spark, files):
    """Create a DataFrame of raw lines from ``{file_name: records}``, adding a header to each file."""
    lines = [
        {"file_name": file_name, "line_no": line_no, "raw_line": line}
        for file_name, records in files.items()
        for line_no, line in enumerate(["header", *records], 1)
    ]
    archive_df = spark.createDataFrame(pa.Table.from_pylist(lines, LINE_ARCHIVE_SCHEMA))
    return archive_df.withColumnRenamed("line_no", "position")


def write_tables(data_dir, tables):
    """Append one Parquet file to each named table's directory."""
    for name, rows in tables.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_number = len(list(table_dir.iterdir()))
        # Write then rename atomically so a running stream never reads a partial file.
        pq.write_table(create_arrow_table(name, rows), table_dir / "_landing")
        (table_dir / "_landing").rename(table_dir / f"part-{part_number}.parquet")
    return str(data_dir)


def run_duckdb_query(data_dir, query):
    """Run a DuckDB query over the billing tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def collect_tuples(result, *columns):
    """Collect the rows of a DataFrame or Arrow table as tuples, preserving row order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def collect_formatted(result, *columns):
    """Like ``collect_tuples``, but format decimals as strings so expected values are easy to write."""
    return [
        tuple(str(value) if isinstance(value, Decimal) else value for value in row)
        for row in collect_tuples(result, *columns)
    ]


def assert_same_table(actual, expected):
    """Assert that column names, column types and rows match, ignoring row order."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = Counter(collect_tuples(actual))
    expected_rows = Counter(collect_tuples(expected))
    assert (
        actual_rows == expected_rows
    ), f"extra: {list(actual_rows - expected_rows)[:3]}, missing: {list(expected_rows - actual_rows)[:3]}"


def to_cents(exact):
    """Round an exact number to two decimal places, with ties rounded away from zero."""
    cents = floor(abs(Fraction(exact)) * 100 + Fraction(1, 2))
    return Decimal(f"{-cents if exact < 0 else cents}e-2")


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
