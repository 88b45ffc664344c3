"""Generate small edge-case billing tables. All people, addresses and errors are synthetic.

IDs are drawn from narrow ranges to force duplicate keys. Values fall on the audit thresholds and
at the limits of their data types, any optional column may be null, and some rows are duplicated.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tillwatch.schemas import BRONZE_TABLES

AMOUNTS = [
    "0.00",
    "0.01",
    "-0.01",
    "19.99",
    "100.00",
    "100.00",
    "250.50",
    "-40.00",
    "7000.00",
]
EXTREME_AMOUNTS = ["99999999.99", "-99999999.99"]
DISCOUNTS = [
    "0",
    "10",
    "15",
    "15",
    "33.33",
    "40",
    "80",
    "80.01",
    "100",
    "100.01",
    "-1",
    "999.99",
]
AMOUNT_DELTAS = [
    "0",
    "0",
    "0",
    "0.01",
    "-0.01",
    "0.02",
    "-0.02",
    "5",
    "100",
    "500",
    "500.01",
]
SOURCES = [
    "caf\u00e9",
    "cafe\u0301",
    "CAFE",
    "cafe ",
    "",
    "søk",
    "sok",
    "email",
    "email",
]
COUNTRIES = [
    "Peru",
    "Peru",
    "Peru",
    "Peru",
    " PERU ",
    "Perú",
    "",
    "Chad",
    "Ａ",
    "\U0001f600",
]
PRODUCT_NAMES = ["Lamp", "lamp", 'Ruler 12"', "Cup, blue", "Ａ", "\U0001f600"]
# Timestamps near midnight, the Unix epoch, a leap day and both DST transitions in New York.
TIMES = [
    datetime(1969, 12, 31, 23, 30),
    datetime(2024, 2, 9, 23, 50),
    datetime(2024, 2, 29, 23, 30),
    datetime(2024, 3, 10, 1, 50),
    datetime(2024, 9, 30, 23, 40),
    datetime(2024, 11, 3, 0, 50),
]
TIME_OFFSETS_SECONDS = [
    0,
    0,
    0.5,
    599,
    600,
    601,
    1200,
    1800,
    1800.5,
    3600,
    4200,
    5400,
    7201,
]


def generate_edge_case_tables(seed, size=1):
    """Return rows for the bronze tables, order changes and four line archives, keyed by table name."""
    generator = _EdgeCaseGenerator(seed, size)
    row_factories = {
        "orders": lambda: generator.many(generator.order, 400),
        "order_items": lambda: generator.many(generator.item, 500),
        "products": lambda: generator.many(generator.product, 30),
        "customers": lambda: generator.many(generator.customer, 60),
    }
    return {
        **{table.bronze_name: row_factories[table.name]() for table in BRONZE_TABLES},
        **{
            f"{t.name}_csv": generator.archive(t, row_factories[t.name]())
            for t in BRONZE_TABLES
        },
        "order_changes": generator.changes(150),
    }


class _EdgeCaseGenerator(random.Random):
    def __init__(self, seed, size):
        super().__init__(seed)
        self.size = size

    def many(self, row_factory, count):
        return self.with_copies([row_factory() for _ in range(count * self.size)])

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def id_below(self, limit, hot_key_fraction=0.0):
        if self.random() < hot_key_fraction:
            return 1
        return self.rarely(
            [0, -1, 2**63 - 1, -(2**63)], self.randrange(limit * self.size)
        )

    def rarely(self, rare_values, default):
        return self.choice(rare_values) if self.random() < 0.02 else default

    def amount(self):
        return Decimal(self.rarely(EXTREME_AMOUNTS, self.choice(AMOUNTS)))

    def near(self, expected_amount):
        billed = round(expected_amount, 2) - Decimal(self.choice(AMOUNT_DELTAS))
        return billed if abs(billed) < 10**8 and self.random() < 0.7 else self.amount()

    def with_nulls(self, **nullable_columns):
        return {
            name: None if self.random() < 0.06 else value
            for name, value in nullable_columns.items()
        }

    def time(self):
        return self.choice(TIMES) + timedelta(seconds=self.choice(TIME_OFFSETS_SECONDS))

    def order(self):
        subtotal = self.amount()
        discount = Decimal(self.choice(DISCOUNTS))
        return {"order_id": self.id_below(600, 0.05)} | self.with_nulls(
            customer_id=self.id_below(50, 0.33),
            order_time=self.time(),
            payment_method=self.choice(["card", "Card", "wallet"]),
            discount_pct=discount,
            subtotal_usd=subtotal,
            total_usd=self.near(subtotal * (1 - discount / 100)),
            country=self.choice(COUNTRIES),
            device=self.choice(["app", "desktop", " "]),
            source=self.choice(SOURCES),
        )

    def item(self):
        price = self.amount()
        quantity = self.rarely([2**31 - 1, -(2**31)], self.choice([1, 1, 2, 3, 0, -1]))
        return self.with_nulls(
            order_id=self.id_below(600, 0.33),
            product_id=self.id_below(30, 0.33),
            unit_price_usd=price,
            quantity=quantity,
            line_total_usd=self.near(price * quantity),
        )

    def product(self):
        price, cost = self.amount(), self.amount()
        return {"product_id": self.id_below(30, 0.15)} | self.with_nulls(
            category=self.choice(["Toys", "Toys", "Toys", "toys", "Books, Maps"]),
            name=self.choice(PRODUCT_NAMES),
            price_usd=price,
            cost_usd=cost,
            margin_usd=self.near(price - cost),
        )

    def customer(self):
        email = f"user{self.id_below(80)}@shop.invalid"
        return {"customer_id": self.id_below(50, 0.05)} | self.with_nulls(
            name=self.choice(PRODUCT_NAMES),
            email=self.choice([email, email, f" {email.upper()} ", "", " "]),
            country=self.choice(COUNTRIES),
            age=self.choice([-1, 30, 999, self.randrange(100 * self.size)]),
            signup_date=self.choice(
                [date(1969, 12, 31), date(2024, 3, 1), date(2024, 3, 10)]
            ),
            marketing_opt_in=self.choice([True, False]),
        )

    def changes(self, count):
        changes = []
        for change_id in range(count * self.size):
            order = self.order()
            is_deleted = self.random() < 0.25
            order["order_id"] = self.id_below(100, 0.33)
            if is_deleted and self.random() < 0.5:
                order = {"order_id": order["order_id"]}
            change = dict(
                change_id=change_id, changed_at=self.time(), is_deleted=is_deleted
            )
            changes.append(change | order)
        return self.with_copies(changes)

    def archive(self, table, rows):
        header = ",".join(table.columns)
        files = {
            f"{table.name}_{suffix}.csv": [header]
            for suffix in ("a", "B", "c d+e", "empty")
        }
        for row in rows:
            line = ",".join(self.field(row[column]) for column in table.columns)
            malformed_lines = [
                "",
                " ",
                header,
                line + ",",
                line[: len(line) // 2],
                '"' + line,
            ]
            lines = files[self.choice(list(files)[:3])]
            lines.append(
                self.rarely(malformed_lines, self.rarely(malformed_lines, line))
            )
        return [
            {"file_name": file_name, "line_no": line_no, "raw_line": line}
            for file_name, lines in files.items()
            for line_no, line in enumerate(lines, 1)
        ]

    def field(self, value):
        text = self.choice(["", "\\N"]) if value is None else str(value)
        text = self.rarely(
            ["1.005", "1e3", " 7", "x" * 151, "123456789.00", "2023-02-29"], text
        )
        if "," in text or '"' in text or self.random() < 0.1:
            return '"' + text.replace('"', '""') + '"'
        return text
