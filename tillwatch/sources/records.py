"""Parse CSV lines into typed records and report the validation errors for each invalid record.

Spark's CSV reader repairs broken quoting and converts invalid values to null, either of which would
silently accept incorrect amounts. Parsing and validation therefore use explicit column expressions.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    get,
    is_valid_utf8,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    nullif,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import StringType

from tillwatch.schemas import Field, Table

# Validation rules that a record can fail.
MALFORMED = "malformed"
BAD_VALUE = "bad_value"
TOO_LONG = "too_long"
NULL_KEY = "null_key"
DUPLICATE_KEY = "duplicate_key"

SOURCE_METADATA_COLS = ("file_name", "position", "raw_line")

# CSV dialect: fields are comma-separated and optionally double-quoted, with "" as an escaped
# quote. An empty field or \N represents null.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_NULL_MARKERS = ("", r"\N")
# A field with no embedded commas or quotes, so its enclosing quotes can simply be stripped.
_SIMPLE_FIELD_PATTERN = r'"[^",]*+"|[^",]*+'

# Required format for each data type. The cast then rejects out-of-range values and invalid dates.
_INTEGER_PATTERN = "[+-]?[0-9]+"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "long": _INTEGER_PATTERN,
    "integer": _INTEGER_PATTERN,
    "decimal": _INTEGER_PATTERN + r"(?:\.[0-9]+)?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}",
    "boolean": "(?i:1|0|true|false)",
}


def is_record() -> Column:
    """Return a predicate that excludes empty lines and the header, regardless of its content."""
    return (col("position") > 1) & (col("raw_line") != "")


def is_valid() -> Column:
    """Return a predicate for parsed records that pass all validation rules."""
    return col("reason").isNull()


def parse_records(lines_df: DataFrame, table: Table) -> DataFrame:
    """Return one row per record with source metadata, the table's typed columns and ``reason``.

    ``reason`` is null for a valid record. It is "malformed" if the encoding, quoting or field count
    is invalid. Otherwise it is a comma-separated list of "rule:column" errors. Invalid values are
    set to null, as are all values of a malformed record.
    """
    raw_values = {
        field: get("_fields", index) for index, field in enumerate(table.fields)
    }
    typed_df = (
        lines_df.filter(is_record())
        .withColumn("_fields", _split_csv_line(col("raw_line")))
        .withColumn("_fields", when(size("_fields") == len(raw_values), col("_fields")))
        .withColumns(
            {
                field.name: _cast_field(field, raw_value)
                for field, raw_value in raw_values.items()
            }
        )
    )
    records_df = typed_df.select(
        *SOURCE_METADATA_COLS,
        *table.columns,
        _get_rejection_reason(table, raw_values).alias("reason"),
    )
    # Other tools reject Parquet files that contain invalid UTF-8 strings.
    return records_df.withColumn("raw_line", make_valid_utf8("raw_line"))


def explode_validation_errors(records_df: DataFrame) -> DataFrame:
    """Return one row per error in ``reason``, with ``column_name``, ``rule`` and source metadata."""
    errors_df = records_df.select(
        *SOURCE_METADATA_COLS, explode(split("reason", ",")).alias("fault")
    )
    parts = split("fault", ":")
    return errors_df.select(
        get(parts, 1).alias("column_name"),
        parts[0].alias("rule"),
        *SOURCE_METADATA_COLS,
    )


def _split_csv_line(line: Column) -> Column:
    """Split a line into field strings, or return null if it is malformed. Fast paths come first."""

    def all_fields_match(field: str) -> Column:
        return line.rlike(rf"\A(?:{field})(?:,(?:{field}))*+\z")

    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return (
        when(~is_valid_utf8(line), None)
        .when(~line.contains('"'), split(line, ","))
        .when(
            all_fields_match(_SIMPLE_FIELD_PATTERN), split(replace(line, lit('"')), ",")
        )
        .when(all_fields_match(_FIELD_PATTERN), transform(fields, _unquote))
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _cast_field(field: Field, raw_value: Column) -> Column:
    if field.data_type == StringType():
        return when(
            ~raw_value.isin(*_NULL_MARKERS) & (length(raw_value) <= field.max_length),
            raw_value,
        )
    has_valid_format = raw_value.rlike(
        rf"\A{_TYPE_PATTERNS[field.data_type.typeName()]}\z"
    )
    return when(has_valid_format, raw_value.try_cast(field.data_type))


def _get_rejection_reason(table: Table, raw_values: dict[Field, Column]) -> Column:
    has_null = reduce(or_, (col(column).isNull() for column in table.columns))
    errors = array(
        *(
            _get_field_error(table, field, raw_value)
            for field, raw_value in raw_values.items()
        )
    )
    # concat_ws already skips nulls. The filter is here to split Spark's generated method, which
    # would otherwise be too large for the JVM to JIT-compile and would run at half the speed.
    error_list = nullif(concat_ws(",", F.filter(errors, isnotnull)), lit(""))
    return when(col("_fields").isNull(), MALFORMED).when(has_null, error_list)


def _get_field_error(table: Table, field: Field, raw_value: Column) -> Column:
    rule = TOO_LONG if field.data_type == StringType() else BAD_VALUE
    null_error = f"{NULL_KEY}:{field.name}" if field.name == table.key else None
    return when(
        col(field.name).isNull(),
        when(raw_value.isin(*_NULL_MARKERS), null_error).otherwise(
            f"{rule}:{field.name}"
        ),
    )
