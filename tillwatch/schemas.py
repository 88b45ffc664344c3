"""Schemas, string length limits and primary keys of the billing tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AMOUNT_TYPE = DecimalType(10, 2)
PERCENT_TYPE = DecimalType(5, 2)


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` limits string length, in Unicode code points."""

    name: str
    data_type: DataType
    max_length: int | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. CSV fields map to ``fields`` by position."""

    name: str
    key: str | None
    fields: tuple[Field, ...]

    @property
    def bronze_name(self) -> str:
        return f"bronze_{self.name}"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )


ORDERS = Table(
    name="orders",
    key="order_id",
    fields=(
        Field("order_id", LongType()),
        Field("customer_id", LongType()),
        Field("order_time", TimestampNTZType()),
        Field("payment_method", StringType(), 50),
        Field("discount_pct", PERCENT_TYPE),
        Field("subtotal_usd", AMOUNT_TYPE),
        Field("total_usd", AMOUNT_TYPE),
        Field("country", StringType(), 50),
        Field("device", StringType(), 50),
        Field("source", StringType(), 30),
    ),
)

ORDER_ITEMS = Table(
    name="order_items",
    key=None,
    fields=(
        Field("order_id", LongType()),
        Field("product_id", LongType()),
        Field("unit_price_usd", AMOUNT_TYPE),
        Field("quantity", IntegerType()),
        Field("line_total_usd", AMOUNT_TYPE),
    ),
)

PRODUCTS = Table(
    name="products",
    key="product_id",
    fields=(
        Field("product_id", LongType()),
        Field("category", StringType(), 50),
        Field("name", StringType(), 100),
        Field("price_usd", AMOUNT_TYPE),
        Field("cost_usd", AMOUNT_TYPE),
        Field("margin_usd", AMOUNT_TYPE),
    ),
)

CUSTOMERS = Table(
    name="customers",
    key="customer_id",
    fields=(
        Field("customer_id", LongType()),
        Field("name", StringType(), 100),
        Field("email", StringType(), 150),
        Field("country", StringType(), 50),
        Field("age", IntegerType()),
        Field("signup_date", DateType()),
        Field("marketing_opt_in", BooleanType()),
    ),
)

ORDER_CHANGES = Table(
    name="order_changes",
    key="change_id",
    fields=(
        Field("change_id", LongType()),
        Field("changed_at", TimestampNTZType()),
        Field("is_deleted", BooleanType()),
        *ORDERS.fields,
    ),
)

BRONZE_TABLES = (ORDERS, ORDER_ITEMS, PRODUCTS, CUSTOMERS)
