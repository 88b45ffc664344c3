"""Run bronze data quality checks and persist the failures, or enforce them in a clean layer."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from tillwatch.functions.money import total
from tillwatch.operators import cleaning
from tillwatch.operators.quality import build_bronze_checks
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy
from tillwatch.schemas import (
    AMOUNT_TYPE,
    BRONZE_TABLES,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Table,
)
from tillwatch.session import run_concurrently
from tillwatch.sources.store import Transaction, Store
from tillwatch.sources.tables import Bronze

_BILLED_COLUMNS = {ORDERS: "total_usd", ORDER_ITEMS: "line_total_usd"}


def check_failures_table_name(check_name: str) -> str:
    """Return the name of the table that stores the rows failing a check."""
    return f"offenders_{check_name}"


def clean_table_name(table: Table) -> str:
    """Return the name of the table that stores the valid rows of ``table``."""
    return f"clean_{table.name}"


def rejected_table_name(table: Table) -> str:
    """Return the name of the table that stores rejected ``table`` rows with their ``outcome``."""
    return f"quarantine_{table.bronze_name}"


def run_checks(
    store: Store, bronze: Bronze, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Run all ten bronze checks, persist their failing rows and return one result row per check.

    Failing rows do not abort the run. If a check cannot execute, for example because its table is
    unreadable, the output of the other checks is still committed before the error is raised.
    """
    checks, errors = build_bronze_checks(policy), []

    def run_check(commit: Transaction, name: str) -> None:
        commit.forget(check_failures_table_name(name))
        try:
            commit.append(check_failures_table_name(name), checks[name](bronze))
        except Exception as error:
            error.add_note(f"in the check {name}")
            errors.append(error)

    with store.commit() as commit:
        run_concurrently(
            store.spark, (partial(run_check, commit, name) for name in checks)
        )
    if errors:
        raise ExceptionGroup("some bronze checks could not run", errors)

    failure_counts = (
        store.read(check_failures_table_name(name)).select(
            lit(name).alias("check_name"), count("*").alias("offenders")
        )
        for name in checks
    )
    return reduce(DataFrame.unionByName, failure_counts).withColumn(
        "passed", col("offenders") == 0
    )


def build_clean_layer(
    store: Store, bronze: Bronze, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Write four tables with unique keys, valid values and no orphans, and quarantine other rows.

    Parent tables are cleaned first, so a row whose parent was quarantined counts as an orphan.
    Returns the row count and billed amount per table and outcome.
    """

    def write_clean_and_rejected(
        commit: Transaction, table: Table, validated: DataFrame
    ) -> DataFrame:
        clean_table = clean_table_name(table)
        rejected_table = rejected_table_name(table)
        commit.forget(clean_table, rejected_table)
        route = when(col("outcome") == cleaning.KEPT, clean_table).otherwise(
            rejected_table
        )
        columns_by_table = {
            clean_table: table.columns,
            rejected_table: [*table.columns, "outcome"],
        }
        return commit.append_routed(validated, route, columns_by_table)[0]

    def clean_products(commit: Transaction) -> DataFrame:
        return write_clean_and_rejected(
            commit,
            PRODUCTS,
            cleaning.validate_unique_keys(bronze.products, PRODUCTS.key),
        )

    def clean_customers_and_orders(commit: Transaction) -> DataFrame:
        customers = write_clean_and_rejected(
            commit,
            CUSTOMERS,
            cleaning.validate_unique_keys(bronze.customers, CUSTOMERS.key),
        )
        return write_clean_and_rejected(
            commit, ORDERS, cleaning.validate_orders(bronze.orders, customers, policy)
        )

    with store.commit() as commit:
        orders, products = run_concurrently(
            store.spark,
            [
                partial(clean_customers_and_orders, commit),
                partial(clean_products, commit),
            ],
        )
        write_clean_and_rejected(
            commit,
            ORDER_ITEMS,
            cleaning.validate_order_items(bronze.order_items, orders, products),
        )

    outcomes = reduce(
        DataFrame.unionByName,
        (_read_row_outcomes(store, table) for table in BRONZE_TABLES),
    )
    return outcomes.groupBy("table_name", "outcome").agg(
        count("*").alias("row_count"), total("billed").alias("billed_usd")
    )


def _read_row_outcomes(store: Store, table: Table) -> DataFrame:
    clean_rows = store.read(clean_table_name(table)).withColumn(
        "outcome", lit(cleaning.KEPT)
    )
    billed = (
        col(_BILLED_COLUMNS[table])
        if table in _BILLED_COLUMNS
        else lit(None).cast(AMOUNT_TYPE)
    )
    return clean_rows.unionByName(store.read(rejected_table_name(table))).select(
        lit(table.bronze_name).alias("table_name"), "outcome", billed.alias("billed")
    )
