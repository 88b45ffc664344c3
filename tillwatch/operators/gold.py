"""Gold layer: revenue leakage aggregated by company, product, channel and customer.

Each function turns the unrounded sums from ``operators.totals`` into a published table, so batch
and streaming jobs share one definition. Leakage is signed: overcharges offset undercharges.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, current_date, greatest, lit, when

from tillwatch.functions import rules
from tillwatch.functions.money import safe_percent, safe_divide, round_amount
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy
from tillwatch.scale.lineage import materialize
from tillwatch.scale.windows import add_rank_counts, add_weighted_rank_counts
from tillwatch.schemas import PERCENT_TYPE

PRODUCT_KEY = ("product_id", "product_name", "product_category")
ACCOUNT_KEY = ("customer_id", "country")


def build_leakage_summary(
    company_totals: DataFrame, analysis_date: date | None = None
) -> DataFrame:
    """Return a single row comparing expected and realized line revenue.

    ``company_totals`` is the output of ``aggregate_line_totals`` with no grouping key. The
    percentage is relative to realized revenue. ``analysis_date`` labels the row and defaults to today.
    """
    leakage = col("due") - col("billed")
    return company_totals.select(
        (lit(analysis_date) if analysis_date else current_date()).alias(
            "analysis_date"
        ),
        round_amount("due").alias("total_expected_revenue"),
        round_amount("billed").alias("total_realized_revenue"),
        round_amount(leakage).alias("revenue_diff"),
        safe_percent(leakage, col("billed")).alias("revenue_leakage_pct"),
    )


def build_product_leakage(catalog_totals: DataFrame) -> DataFrame:
    """Compare expected and realized revenue per product.

    The percentage is relative to expected revenue.
    """
    leakage = col("due") - col("billed")
    return catalog_totals.select(
        *PRODUCT_KEY,
        col("units").alias("total_unit_sold"),
        round_amount("due").alias("expected_revenue"),
        round_amount("billed").alias("realized_revenue"),
        round_amount(leakage).alias("revenue_leakage"),
        safe_percent(leakage, col("due")).alias("revenue_leakage_pct"),
    )


def build_margin_performance(catalog_totals: DataFrame) -> DataFrame:
    """Return revenue, cost and gross profit per product, before order discounts."""
    profit = col("billed") - col("cost")
    return catalog_totals.select(
        *PRODUCT_KEY,
        col("units").alias("total_units_sold"),
        round_amount("billed").alias("total_revenue"),
        round_amount("cost").alias("total_cost"),
        round_amount(profit).alias("gross_profit"),
        safe_percent(profit, col("billed")).alias("gross_margin_pct"),
    )


def discount_abuse(
    totals: DataFrame,
    keys: Sequence[str] = ("source",),
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the average discount, leakage and an abuse flag for each group.

    ``totals`` is the output of ``aggregate_order_totals`` grouped by ``keys``. The flag is evaluated
    on unrounded values, so an average displayed as 40.00 can still trigger it.
    """
    discount_pct_sum = col("discount_points")
    discount_count = col("discount_points_terms")
    exceeds_discount_limit = (
        discount_pct_sum > discount_count * policy.abuse_mean_discount_pct
    )
    exceeds_leakage_limit = col("leakage") > policy.abuse_leakage_usd
    return totals.select(
        *keys,
        "total_orders",
        safe_divide(discount_pct_sum, discount_count)
        .cast(PERCENT_TYPE)
        .alias("avg_discount_pct"),
        round_amount("discount_value").alias("total_discount_value_usd"),
        round_amount("leakage").alias("discount_leakage_usd"),
        when(exceeds_discount_limit | exceeds_leakage_limit, rules.YES)
        .otherwise(rules.NO)
        .alias("discount_abuse_flag"),
    )


def build_risk_profile(
    account_totals: DataFrame, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return revenue, discounts, leakage and a fixed-threshold risk tier per customer."""
    leakage = col("leakage")
    return account_totals.select(
        *ACCOUNT_KEY,
        "total_orders",
        round_amount("billed").alias("total_revenue"),
        round_amount("discount_value").alias("total_discount_received"),
        col("flagged_orders").alias("discount_mismatch_count"),
        round_amount(leakage).alias("total_dis_leakage"),
        safe_percent(leakage, col("billed")).alias("leakage_pct_of_revenue"),
        rules.risk_tier(leakage, col("total_orders"), policy).alias("risk_category"),
    )


def customer_leakage(account_totals: DataFrame) -> DataFrame:
    """Return order count, revenue and rounded leakage per customer, for ``build_leakage_ranking``."""
    return account_totals.select(
        *ACCOUNT_KEY,
        "total_orders",
        round_amount("billed").alias("total_revenue"),
        round_amount("leakage").alias("total_leakage"),
    )


def build_leakage_ranking(
    customers: DataFrame,
    policy: AuditPolicy = DEFAULT_POLICY,
    *,
    worst_is_high: bool = False
) -> DataFrame:
    """Add a rank, percentile and risk band by ``total_leakage`` within each ``country``.

    The largest leakage has rank 1, ties share a rank and nulls sort last. By default the percentile
    increases with the rank, so the High band contains the *smallest* leakages, as the published
    table's definition requires. ``worst_is_high`` reverses the percentile but not the rank.

    ``customers`` is read more than once, so materialize it if it is expensive to compute.
    """
    return _add_rank_columns(
        add_rank_counts(customers, "country", "total_leakage"), policy, worst_is_high
    )


def leakage_standings(
    customers: DataFrame,
    policy: AuditPolicy = DEFAULT_POLICY,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Rank like ``build_leakage_ranking``, with one row and a ``customer_count`` per tie group.

    This scans ``customers`` once and avoids joining back to it, so prefer it for reports that only
    need counts. ``extra_aggs`` are additional aggregates over the customers in each tie group.
    """
    keys = "country", "total_leakage"
    tie_groups = customers.groupBy(*keys).agg(
        count("*").alias("customer_count"), *extra_aggs
    )
    # The tie groups are read twice. Spark reuses the shuffle only if both reads need the same columns.
    tie_groups = materialize(tie_groups) if extra_aggs else tie_groups
    return _add_rank_columns(
        add_weighted_rank_counts(tie_groups, *keys, "customer_count"), policy
    )


def _add_rank_columns(
    rank_counts: DataFrame, policy: AuditPolicy, worst_is_high: bool = False
) -> DataFrame:
    preceding_count = col("peers_below" if worst_is_high else "peers_above")
    denominator = greatest(col("peers") - 1, lit(1))
    return rank_counts.select(
        *rank_counts.drop("peers", "peers_above", "peers_below").columns,
        (col("peers_above") + 1).alias("leakage_rank_in_country"),
        safe_percent(preceding_count, denominator)
        .cast("double")
        .alias("leakage_percentile"),
        rules.percentile_band(preceding_count, denominator, policy).alias(
            "risk_category"
        ),
    )
