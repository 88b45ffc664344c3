"""Queries pinned to the reporting date, so their results depend only on the input data."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.queries.layers import REPORTING_DATE, gold_revenue_leakage_summary


def leakage_summary_on_reporting_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``gold_revenue_leakage_summary`` with ``REPORTING_DATE`` as the analysis date."""
    return gold_revenue_leakage_summary(spark, data_dir, REPORTING_DATE)
