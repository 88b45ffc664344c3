"""Tests for reading and parsing CSV deliveries. All records, valid and invalid, are synthetic."""

import gzip
import random
from datetime import date, datetime
from fractions import Fraction
from itertools import groupby, product

import pytest

from tests.support import (
    assert_same_table,
    run_duckdb_query,
    create_raw_lines_df,
    collect_formatted,
    to_cents,
    collect_tuples,
)
from tillwatch.queries import deliveries
from tillwatch.schemas import BRONZE_TABLES, ORDERS, PRODUCTS, Table
from tillwatch.sources.delivery import read_lines
from tillwatch.sources.records import parse_records

FIELDS_BY_NAME = {
    field.name: field for table in BRONZE_TABLES for field in table.fields
}


def parse_csv_records(spark, table, records):
    return parse_records(
        create_raw_lines_df(spark, {"file.csv": records}), table
    ).orderBy("position")


def split_by_hand(line):
    """Split a CSV line with a reference state machine, returning None if its quoting is invalid."""
    fields, state = [""], "start"
    for character in line:
        if state == "enclosed":
            if character == '"':
                state = "closed"
            else:
                fields[-1] += character
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "enclosed"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + character, "plain"
    return None if state == "enclosed" else fields


def test_quoting_matches_reference_parser_on_all_short_lines(spark):
    table = Table("pairs", None, (FIELDS_BY_NAME["country"], FIELDS_BY_NAME["device"]))
    lines = [
        "".join(chars)
        for length in range(1, 9)
        for chars in product('a,"', repeat=length)
    ]
    expected = [
        (
            (fields[0] or None, fields[1] or None, None)
            if fields and len(fields) == 2
            else (None, None, "malformed")
        )
        for fields in map(split_by_hand, lines)
    ]
    assert (
        collect_tuples(
            parse_csv_records(spark, table, lines), "country", "device", "reason"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("column", "fitting", "unfit"),
    [
        (
            "order_id",
            {"+7": 7, "-0": 0, "0" * 40 + "1": 1, str(-(2**63)): -(2**63)},
            [str(2**63), "1.0", "1e3", " 1", "1 ", "1\r", "+", "٣", "0x1", "1L"],
        ),
        ("quantity", {"2147483647": 2**31 - 1}, ["2147483648", "2.5"]),
        (
            "total_usd",
            {
                "1.005": "1.01",
                "-1.005": "-1.01",
                "99999999.994": "99999999.99",
                "+3": "3.00",
            },
            ["99999999.995", "1.", ".5", "1e2", "NaN", "$5", "9" * 5000],
        ),
        ("discount_pct", {"999.99": "999.99"}, ["1000", "999.995"]),
        (
            "signup_date",
            {"2024-02-29": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)},
            ["2023-02-29", "0000-01-01", "2024-2-9", "2024-02", "2024-02-09 10:00:00"],
        ),
        (
            "order_time",
            {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)},
            [
                "2024-03-10",
                "2024-03-10 24:00:00",
                "2024-03-10 23:59:60",
                "2024-03-10T02:30:00",
            ],
        ),
        (
            "marketing_opt_in",
            {"1": True, "0": False, "tRuE": True, "FALSE": False},
            ["yes", "t", "2", "01", "falſe"],
        ),
        (
            "source",
            {text: text for text in ("\U0001f600" * 30, " a ", "\\n", "a\\", "a b")},
            ["e\u0301" * 16, "x" * 31, '""' * 50_000],
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_each_type_parses_valid_values_and_rejects_invalid_values(
    spark, column, fitting, unfit
):
    table = Table("single", None, (FIELDS_BY_NAME[column],))
    fitting = {**fitting, "": None, "\\N": None}
    rule = "too_long" if column == "source" else "bad_value"
    parsed_df = parse_csv_records(
        spark, table, [f'"{text}"' for text in (*fitting, *unfit)]
    )
    assert collect_formatted(parsed_df, column, "reason") == [
        *((value, None) for value in fitting.values()),
        *[(None, f"{rule}:{column}")] * len(unfit),
    ]


def test_arbitrary_precision_amounts_are_rounded_once(spark):
    rng = random.Random(0)
    raw_amounts = [
        rng.choice(["", "-", "+"])
        + "".join(rng.choices("099", k=rng.randint(1, 10)))
        + "."
        + "".join(rng.choices("04599", k=3))
        + rng.choice("09") * rng.randint(0, 60)
        for _ in range(1000)
    ]
    rounded_amounts = [to_cents(Fraction(text)) for text in raw_amounts]
    parsed_df = parse_csv_records(
        spark, Table("single", None, (FIELDS_BY_NAME["total_usd"],)), raw_amounts
    )
    expected = [(value if abs(value) < 10**8 else None,) for value in rounded_amounts]
    assert collect_tuples(parsed_df, "total_usd") == expected


def test_reason_lists_all_validation_errors(spark):
    reasons = {
        '1,Toys,"Ruler, 12""",2,1,1': None,
        f",{'x' * 51},Lamp,two,1,1": "null_key:product_id,too_long:category,bad_value:price_usd",
        "one,Toys,Lamp,2,1,1": "bad_value:product_id",
        "1,,,,,": None,
        "1,Toys,Lamp,two,1": "malformed",
        " ": "malformed",
    }
    assert (
        dict(
            collect_tuples(
                parse_csv_records(spark, PRODUCTS, ["", *reasons]), "raw_line", "reason"
            )
        )
        == reasons
    )


def test_line_order_is_preserved_when_files_span_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "700")
    configure("spark.sql.files.openCostInBytes", "1")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    files = {
        "orders.csv": ["", *(f"line {number}" * (number % 3) for number in range(500))],
        "orders_1 +%20é.csv": ["header", "carriage\rreturn", " "],
        "orders_2.csv": ["header"],
        "orders_3.csv.gz": ["header", *map(str, range(400))],
    }
    ignored_files = {"order_items.csv": ["other"], "orders_4.csv.part": ["half"]}
    for name, lines in (files | ignored_files).items():
        content = "".join(f"{line}\n" for line in lines).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith("gz") else content
        )

    all_rows = sorted(collect_tuples(read_lines(spark, str(tmp_path), ORDERS)))
    rows_by_file = {
        name: list(rows) for name, rows in groupby(all_rows, key=lambda row: row[0])
    }
    assert {
        name: [row[2] for row in rows] for name, rows in rows_by_file.items()
    } == files
    assert all(rows[0][1] == 1 for rows in rows_by_file.values())
    assert len({row[:2] for row in all_rows}) == len(all_rows)


def test_missing_file_raises_file_not_found(spark, tmp_path):
    (tmp_path / "order_items.csv").write_text("header\n")
    with pytest.raises(FileNotFoundError):
        read_lines(spark, str(tmp_path), ORDERS)


def test_accepts_crlf_and_rejects_invalid_utf8(spark, tmp_path):
    lines = [
        b"header",
        "1,Décor,Vase,3,2,1".encode(),
        b"",
        "2,Décor,Vase,3,2,1".encode("latin-1"),
    ]
    (tmp_path / "products.csv").write_bytes(b"".join(line + b"\r\n" for line in lines))
    parsed_df = parse_records(read_lines(spark, str(tmp_path), PRODUCTS), PRODUCTS)
    assert collect_formatted(
        parsed_df, "raw_line", "category", "margin_usd", "reason"
    ) == [
        ("1,Décor,Vase,3,2,1", "Décor", "1.00", None),
        ("2,D\ufffdcor,Vase,3,2,1", None, None, "malformed"),
    ]


def test_ignores_subdirectories_and_treats_glob_characters_literally(spark, tmp_path):
    delivery_dir = tmp_path / "delivery [1]"
    (delivery_dir / "day=1").mkdir(parents=True)
    (delivery_dir / "order_items_{a}.csv").write_text("header\n1,2,3,4,12\n")
    (delivery_dir / "day=1" / "order_items.csv").write_text("header\n9,9,9,9,81\n")
    for _ in range(2):
        loaded_df = deliveries.load_order_items_csv(
            spark, str(delivery_dir), str(delivery_dir / "store")
        )
        assert collect_tuples(loaded_df, "order_id") == [(1,)]


def test_loading_csv_files_matches_loading_archived_lines(spark, shop_dir, tmp_path):
    lines = collect_tuples(
        run_duckdb_query(
            shop_dir, "SELECT file_name, raw_line FROM orders_csv ORDER BY 1, line_no"
        )
    )
    for name, rows in groupby(lines, key=lambda row: row[0]):
        (tmp_path / name).write_bytes("".join(f"{line}\n" for _, line in rows).encode())
    loaded_df = deliveries.load_orders_csv(spark, str(tmp_path))
    assert_same_table(
        loaded_df, run_duckdb_query(shop_dir, deliveries.LOAD_ORDERS_CSV_SQL)
    )
