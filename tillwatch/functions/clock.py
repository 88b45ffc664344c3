"""Date/time helpers for timezone-naive timestamps, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    floor,
    hour,
    minute,
    month,
    second,
    trunc,
    unix_date,
    year,
)


def to_day(time_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(time_col).cast("date")


def to_month_start(time_col: str) -> Column:
    """Truncate a timestamp or date column to the first day of its month."""
    return trunc(to_day(time_col), "month")


def calendar_months_between(end_col: str, start_col: str) -> Column:
    """Return the number of calendar months from ``start_col`` to ``end_col``."""
    return (year(end_col) - year(start_col)) * 12 + month(end_col) - month(start_col)


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width, epoch-aligned time bucket containing a timestamp."""
    if width < timedelta(seconds=1) or width.microseconds:
        raise ValueError(
            f"a slot must be a positive number of whole seconds, not {width}"
        )
    epoch_hours = unix_date(timestamp.cast("date")).cast("long") * 24 + hour(timestamp)
    epoch_seconds = (epoch_hours * 60 + minute(timestamp)) * 60 + second(timestamp)
    return floor(epoch_seconds / width.total_seconds())
