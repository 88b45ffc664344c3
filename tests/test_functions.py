import random
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from tests.support import create_bronze_layer, to_cents, collect_tuples
from tillwatch.functions.clock import time_bucket
from tillwatch.functions.money import safe_percent, safe_divide
from tillwatch.functions.text import normalize_case_and_accents


def test_ratios_are_rounded_once(spark):
    rng = random.Random(0)

    def random_decimal_string(decimals):
        limit = 10 ** rng.randrange(1, 24)
        return f"{rng.randrange(-limit, limit)}e-{decimals}"

    pairs = [
        ("1234496", "10000000"),
        ("12344999999999", "100000000000000"),
        ("-12344999999999", "100000000000000"),
        ("1", "800"),
        ("1", "-200"),
        ("214748364699999999", "0.01"),
        ("5", "0"),
        *((random_decimal_string(6), random_decimal_string(2)) for _ in range(2000)),
    ]
    rows = [(Decimal(a), Decimal(b)) for a, b in pairs]
    a, b = col("a"), col("b")
    result = spark.createDataFrame(rows, "a decimal(38,6), b decimal(38,2)").select(
        safe_divide(a, b).alias("quotient"), safe_percent(a, b).alias("percent")
    )
    assert collect_tuples(result) == [
        tuple(
            to_cents(scale * Fraction(a) / Fraction(b)) if b else None
            for scale in (1, 100)
        )
        for a, b in rows
    ]


def test_time_bucket_uses_wall_clock_time_across_epoch_and_dst(spark):
    times = [
        "1969-12-31 23:59:59.5",
        "1970-01-01 00:00",
        "2024-03-10 01:59",
        "2024-03-10 03:00",
    ]
    orders_df = create_bronze_layer(
        spark, orders=[{"order_time": time} for time in times]
    ).orders
    buckets_df = orders_df.select(time_bucket(orders_df.order_time, timedelta(hours=1)))
    buckets = [bucket for (bucket,) in collect_tuples(buckets_df)]
    assert buckets[:2] == [-1, 0]
    assert buckets[3] - buckets[2] == 2


def test_time_bucket_rejects_zero_width(spark):
    with pytest.raises(ValueError):
        time_bucket(col("order_time"), timedelta(0))


def test_normalization_lowercases_and_strips_accents_but_preserves_letters_and_spaces(
    spark,
):
    expected = {
        "CAFÉ": "cafe",
        "cafe\u0301 ": "cafe ",
        "İı": "iı",
        "Øß": "øß",
        "": "",
        None: None,
    }
    text_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert (
        dict(collect_tuples(text_df.select("text", normalize_case_and_accents("text"))))
        == expected
    )
