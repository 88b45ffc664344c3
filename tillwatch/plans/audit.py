"""End-to-end audit pipeline, from CSV files to persisted reports."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillwatch.functions.money import round_amount
from tillwatch.operators import reports
from tillwatch.plans.checking import run_checks
from tillwatch.plans.layers import Layers
from tillwatch.plans.loading import load_delivery, quarantine_table_name
from tillwatch.plans.publishing import Database
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy
from tillwatch.scale.lineage import materialize
from tillwatch.schemas import BRONZE_TABLES
from tillwatch.session import run_concurrently
from tillwatch.sources.store import Transaction, Store, with_sort_position
from tillwatch.sources.tables import Bronze

CHECK_RESULTS = "check_verdicts"
HEADLINE = "headline"


def report_table_name(report_name: str) -> str:
    """Return the name of the table that stores a report."""
    return f"report_{report_name}"


def run_audit(
    store: Store,
    input_dir: str,
    database_name: str,
    analysis_date: date | None = None,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Load and check a CSV delivery, publish its layers, write reports and return headline metrics.

    Loading, checking and reporting each run in one transaction and overwrite the previous run's
    output, so an interrupted audit can safely be rerun.
    """
    spark = store.spark
    database = Database(store, database_name, policy, analysis_date)
    load_delivery(store, input_dir)
    bronze = Bronze(lambda table: store.read(table.bronze_name))
    check_results, _ = run_concurrently(
        spark, [partial(run_checks, store, bronze, policy), database.attach]
    )

    layers = Layers(bronze, policy, analysis_date, share_totals=True)
    with store.commit() as commit:
        margins, _, _ = run_concurrently(
            spark,
            [
                partial(_write_product_reports, commit, layers),
                partial(_write_customer_reports, commit, layers),
                partial(commit.replace, CHECK_RESULTS, check_results),
            ],
        )
        return commit.replace(
            HEADLINE, _build_headline_metrics(commit, layers, margins)
        )


def _write_product_reports(commit: Transaction, layers: Layers) -> DataFrame:
    """Write the five product reports and return the margin DataFrame they are derived from."""
    margins = materialize(layers.gold_margin_performance)
    _write_reports(
        commit,
        loss_making_products=reports.get_loss_making_products(margins),
        low_margin_products=with_sort_position(
            reports.low_margin_products(margins, layers.policy)
        ),
        margin_distribution=reports.get_margin_distribution(margins),
        top_profit_products=with_sort_position(reports.top_profit_products(margins)),
        revenue_reconciliation=reports.reconcile_revenue(
            margins, layers.product_totals
        ),
    )
    return margins


def _write_customer_reports(commit: Transaction, layers: Layers) -> None:
    ranking = materialize(layers.gold_customer_leakage_ranked)
    ranking_with_count = ranking.withColumn("customer_count", lit(1))
    sorted_reports = {
        "high_risk_customers": reports.high_risk_customers(
            layers.gold_customer_risk_profile
        ),
        "risk_distribution_by_country": reports.risk_distribution_by_country(
            ranking_with_count
        ),
        "high_revenue_high_risk_customers": reports.high_revenue_high_risk_customers(
            ranking
        ),
    }
    _write_reports(
        commit,
        **{name: with_sort_position(df) for name, df in sorted_reports.items()},
        ranked_high_risk_customers=reports.filter_high_risk(ranking),
        leakage_percentile_range=reports.leakage_percentile_range(ranking),
    )


def _write_reports(commit: Transaction, **reports_by_name: DataFrame) -> None:
    commit.replace_all(
        {report_table_name(name): df for name, df in reports_by_name.items()}
    )


def _build_headline_metrics(
    commit: Transaction, layers: Layers, margins: DataFrame
) -> DataFrame:
    """Build one row of metrics by unioning single-row DataFrames and summing each column."""

    def count_rows(table_name: str, metric_name: str) -> DataFrame:
        return commit.read(table_name).select(count("*").alias(metric_name))

    metrics = [
        *(count_rows(table.bronze_name, "loaded_rows") for table in BRONZE_TABLES),
        *(
            count_rows(quarantine_table_name(table), "rejected_rows")
            for table in BRONZE_TABLES
        ),
        layers.gold_revenue_leakage_summary.select(
            "total_expected_revenue", "total_realized_revenue", "revenue_diff"
        ),
        layers.customer_totals.agg(
            round_amount(F.sum("leakage")).alias("discount_leakage_usd")
        ),
        count_rows(report_table_name("high_risk_customers"), "high_risk_customers"),
        margins.agg(
            F.sum("total_revenue").alias("gold_revenue"),
            F.sum("total_cost").alias("total_cost"),
        ),
    ]
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), metrics)
    return unioned.agg(*(F.sum(column).alias(column) for column in unioned.columns))
