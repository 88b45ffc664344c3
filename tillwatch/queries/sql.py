"""Building blocks of the DuckDB statements that specify the queries."""

from pyspark.sql.types import StringType

from tillwatch.schemas import ORDERS, Field, Table

LEAKAGE = "(subtotal_usd - subtotal_usd * discount_pct * 0.01 - total_usd)"
DISCOUNT_VALUE = "(subtotal_usd * discount_pct * 0.01)"
IS_FLAGGED = f"coalesce(discount_pct NOT BETWEEN 0 AND 80 OR {LEAKAGE} > 0.01, false)"
DISCOUNT_STATUS = (
    "if(discount_pct NOT BETWEEN 0 AND 80, 'Invalid_Discount',"
    f" if({LEAKAGE} > 0.01, 'Discount Mismatch', 'Ok'))"
)
LINE_VALUE = "(unit_price_usd::DECIMAL(21,2) * quantity)"
LINE_COST = "(cost_usd::DECIMAL(21,2) * quantity)"
IS_MISPRICED = f"({LINE_VALUE} - line_total_usd NOT BETWEEN -0.01 AND 0.01)"
MARGIN_STATUS = (
    "if(price_usd < cost_usd, 'NEGATIVE_MARGIN',"
    " if(price_usd - cost_usd - margin_usd NOT BETWEEN -0.01 AND 0.01, 'MARGIN_MISMATCH', 'OK'))"
)
ORDER_MONTH = "date_trunc('month', order_time)::DATE"

CORRECTED_ORDERS = f"""(
    SELECT * FROM bronze_orders ANTI JOIN order_changes USING (order_id)
    UNION ALL
    SELECT {", ".join(ORDERS.columns)} FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND NOT is_deleted
)"""

# For each column type, its name in DuckDB and how a CSV field of that type must be written.
_CSV_TYPES = {
    "bigint": ("BIGINT", r"[+-]?\d+"),
    "int": ("INTEGER", r"[+-]?\d+"),
    "decimal(10,2)": ("DECIMAL(10,2)", r"[+-]?\d+(\.\d+)?"),
    "decimal(5,2)": ("DECIMAL(5,2)", r"[+-]?\d+(\.\d+)?"),
    "date": ("DATE", r"\d{4}-\d\d-\d\d"),
    "timestamp_ntz": ("TIMESTAMP", r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"),
    "boolean": ("BOOLEAN", "(?i)1|0|true|false"),
}


def round_to_cents(amount: str) -> str:
    """An exact amount rounded to cents."""
    return f"round({amount}, 2)::DECIMAL(38,2)"


def summed(term: str) -> str:
    """A rounded sum that is null without terms."""
    return round_to_cents(f"sum({term})")


def total(term: str) -> str:
    """A rounded sum that is zero without terms."""
    return round_to_cents(f"coalesce(sum({term}), 0)")


def divide_rounded(dividend: str, divisor: str) -> str:
    """A quotient rounded once to cents, in integers since DuckDB divides decimals as doubles."""
    top, bottom = (
        f"(({side})::DECIMAL(38,6) * 1000000)::HUGEINT" for side in (dividend, divisor)
    )
    hundredths = f"(200 * abs({top}) + abs({bottom})) // nullif(2 * abs({bottom}), 0)"
    return f"((sign({top}) * sign({bottom}) * ({hundredths}))::DECIMAL(36,0) * 0.01)::DECIMAL(38,2)"


def percent(part: str, whole: str) -> str:
    """A percentage rounded once to two decimals."""
    return divide_rounded(f"100 * ({part})", whole)


def risk_tier(leakage: str, orders: str) -> str:
    """The fixed-threshold risk tier."""
    return (
        f"if({leakage} BETWEEN 100 AND 500, 'Medium',"
        f" if({leakage} > 500 AND {orders} > 5, 'High', 'Low'))"
    )


ABUSE_METRICS = f"""
    count(*) AS total_orders,
    {divide_rounded("sum(discount_pct)", "count(discount_pct)")}::DECIMAL(5,2) AS avg_discount_pct,
    {summed(DISCOUNT_VALUE)} AS total_discount_value_usd,
    {summed(LEAKAGE)} AS discount_leakage_usd,
    if(sum(discount_pct - 40) > 0 OR sum({LEAKAGE}) > 1000, 'Yes', 'No') AS discount_abuse_flag
"""


def risk_profiles(
    orders: str = "bronze_orders", customers: str = "bronze_customers"
) -> str:
    """The risk profile of each customer, as a subquery."""
    return f"""(
    SELECT customer_id, customers.country, count(*) AS total_orders,
        {summed("total_usd")} AS total_revenue,
        {summed(DISCOUNT_VALUE)} AS total_discount_received,
        count(*) FILTER ({IS_FLAGGED}) AS discount_mismatch_count,
        {summed(LEAKAGE)} AS total_dis_leakage,
        {percent(f"sum({LEAKAGE})", "sum(total_usd)")} AS leakage_pct_of_revenue,
        {risk_tier(f"sum({LEAKAGE})", "count(*)")} AS risk_category
    FROM {orders} AS orders JOIN {customers} AS customers USING (customer_id)
    GROUP BY ALL
)"""


def leakage_ranking(direction: str) -> str:
    """Customers ranked within their country, with the percentile taken in the given direction."""
    return f"""(
    SELECT * EXCLUDE (ahead, peers), {percent("ahead", "peers")}::DOUBLE AS leakage_percentile,
        if(ahead < 0.7 * peers, 'Low', if(ahead < 0.9 * peers, 'Medium', 'High')) AS risk_category
    FROM (
        SELECT customer_id, country, total_orders, total_revenue,
            total_dis_leakage AS total_leakage,
            rank() OVER (home ORDER BY total_leakage DESC NULLS LAST) AS leakage_rank_in_country,
            rank() OVER (home ORDER BY total_leakage {direction}) - 1 AS ahead,
            greatest(count(*) OVER home - 1, 1) AS peers
        FROM {risk_profiles()} WINDOW home AS (PARTITION BY country)
    )
)"""


def csv_records(table: Table) -> str:
    """A line archive's records: each column's value and ``<column>_text``, and ``is_valid``."""
    field = '("(?:[^"]|"")*"|[^",]*),'
    texts = ", ".join(
        f"texts[{number}] AS {column}_text"
        for number, column in enumerate(table.columns, 1)
    )
    values = ", ".join(
        f"{_cast_csv_field(field)} AS {field.name}" for field in table.fields
    )
    fits = " AND ".join(
        f"({column}_text IS NULL) = ({column} IS NULL)" for column in table.columns
    )
    has_key = f"{table.key} IS NOT NULL" if table.key else "true"
    return f"""(
    SELECT *, well_formed AND {fits} AND {has_key} AS is_valid
    FROM (SELECT *, {values} FROM (SELECT file_name, line_no, well_formed, {texts} FROM (
        SELECT *,
            regexp_full_match(raw_line || ',', '({field}){{{len(table.fields)}}}') AS well_formed,
            [nullif(nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), ''), '\\N')
                FOR f IN regexp_extract_all(raw_line || ',', '{field}', 1)] AS texts
        FROM {table.name}_csv
        WHERE line_no > 1 AND raw_line <> ''
    )))
)"""


def valid_rows(table: Table) -> str:
    """The typed columns of a line archive's valid records, as a subquery."""
    return (
        f"(SELECT {', '.join(table.columns)} FROM {csv_records(table)} WHERE is_valid)"
    )


def _cast_csv_field(field: Field) -> str:
    text = f"{field.name}_text"
    if field.data_type == StringType():
        return f"if(length({text}) <= {field.max_length}, {text}, NULL)"
    name, pattern = _CSV_TYPES[field.data_type.simpleString()]
    written_right = (
        f"regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000-%'"
    )
    return f"if({written_right}, try_cast({text} AS {name}), NULL)"
