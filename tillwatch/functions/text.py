"""Normalization helpers for comparing user-entered text."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lower, pandas_udf, trim


def normalize_case_and_padding(text: Column | str) -> Column:
    """Lowercase text and trim leading and trailing spaces."""
    return lower(trim(text))


def normalize_case_and_accents(text: Column | str) -> Column:
    """Apply NFD normalization, strip combining marks and lowercase the text.

    Spark has no Unicode normalization, and its accent-insensitive collations also merge letters
    that must stay distinct, such as "ø" and "o". This uses a pandas UDF, so apply it to
    distinct values rather than to every row.
    """

    # Defined locally so that it is serialized by value and executors need not import this module.
    @pandas_udf("string")
    def normalize_udf(values: pd.Series) -> pd.Series:
        def normalize_value(value: str) -> str:
            chars = unicodedata.normalize("NFD", value)
            return "".join(
                char for char in chars if unicodedata.category(char)[0] != "M"
            ).lower()

        return values.map(normalize_value, na_action="ignore")

    return normalize_udf(text)
