"""Under-billing by customer: over time, by cohort, in rank order and across linked accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, nullif, unix_date

from tillwatch.functions.clock import to_day, to_month_start, calendar_months_between
from tillwatch.functions.money import coalesce_zero, safe_percent, round_amount, total
from tillwatch.functions.rules import HIGH, LOW, MEDIUM, risk_tier
from tillwatch.functions.text import normalize_case_and_padding
from tillwatch.operators import gold
from tillwatch.operators.totals import aggregate_order_totals
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy
from tillwatch.scale.components import connected_components
from tillwatch.scale.joins import join_lookup
from tillwatch.scale.windows import add_bucketed_window_columns


def compute_tier_agreement(
    risk_profile_df: DataFrame, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count the customers in a risk profile by threshold tier and percentile band."""
    tiers = [HIGH, MEDIUM, LOW]
    tier_counts = [count_if(col("risk_category") == tier).alias(tier) for tier in tiers]
    customers_df = risk_profile_df.withColumnRenamed(
        "total_dis_leakage", "total_leakage"
    )
    return (
        gold.leakage_standings(customers_df, policy, tier_counts)
        .unpivot("risk_category", tiers, "threshold_tier", "customers")
        .filter(col("customers") > 0)
        .groupBy("threshold_tier", col("risk_category").alias("percentile_band"))
        .agg(F.sum("customers").alias("customer_count"))
    )


def compute_leakage_concentration(audited_orders_df: DataFrame) -> DataFrame:
    """Rank under-billed customers by descending leakage and add the cumulative share of the total."""
    leakage = col("total_leakage")
    under_billed_df = (
        aggregate_order_totals(
            audited_orders_df.filter(col("customer_id").isNotNull()), "customer_id"
        )
        .select("customer_id", round_amount("leakage").alias("total_leakage"))
        .filter(leakage > 0)
    )
    ranked_df = add_bucketed_window_columns(
        under_billed_df,
        group=[],
        order=[leakage.desc(), "customer_id"],
        running={"leakage_position": lit(1), "cumulative_leakage": leakage},
        overall={"all_leakage": leakage},
    )
    cumulative_pct = safe_percent(col("cumulative_leakage"), col("all_leakage"))
    return ranked_df.withColumn("cumulative_pct", cumulative_pct).drop("all_leakage")


def compute_rolling_risk(
    audited_orders_df: DataFrame,
    window_days: int = 30,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute each customer's risk tier over the trailing ``window_days``, for each order date.

    The window runs over daily totals, so partition size is bounded by the date range even for the
    busiest account.
    """
    daily_df = aggregate_order_totals(
        _filter_orders_with_customer_and_time(audited_orders_df),
        "customer_id",
        to_day("order_time").alias("order_date"),
    )
    trailing_window = (
        Window.partitionBy("customer_id")
        .orderBy(unix_date("order_date"))
        .rangeBetween(1 - window_days, Window.currentRow)
    )
    rolling_df = daily_df.withColumns(
        {
            name: F.sum(name).over(trailing_window)
            for name in ("total_orders", "leakage")
        }
    )
    order_count = col("total_orders")
    leakage = col("leakage")
    return rolling_df.select(
        "customer_id",
        "order_date",
        order_count.alias(f"orders_{window_days}d"),
        round_amount(leakage).alias(f"leakage_{window_days}d"),
        risk_tier(leakage, order_count, policy).alias("risk_category"),
    )


def summarize_signup_cohorts(
    audited_orders_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Aggregate buyers, revenue, discounts and leakage by signup month and months since signup."""
    cohorts_df = (
        customers_df.filter(col("signup_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(to_month_start("signup_date")).alias("signup_month"))
    )
    # With one row per customer and month, the row count equals the distinct buyer count.
    monthly_df = aggregate_order_totals(
        _filter_orders_with_customer_and_time(audited_orders_df),
        "customer_id",
        to_month_start("order_time").alias("order_month"),
    )
    months_since_signup = calendar_months_between("order_month", "signup_month").alias(
        "months_since_signup"
    )
    return (
        monthly_df.join(cohorts_df, "customer_id")
        .groupBy("signup_month", months_since_signup)
        .agg(
            count("*").alias("buyers"),
            F.sum("total_orders").alias("total_orders"),
            round_amount(F.sum("billed")).alias("total_revenue"),
            round_amount(F.sum("discount_value")).alias("total_discount_received"),
            round_amount(F.sum("leakage")).alias("total_leakage"),
        )
    )


def build_account_links(customers_df: DataFrame) -> DataFrame:
    """Build edges between customer ids that match on email, or on name, age and country.

    Each id is linked only to the smallest id with the same match key, so the edge count stays
    linear rather than quadratic when millions of accounts share a placeholder email.
    """
    email = nullif(normalize_case_and_padding("email"), lit(""))
    identity_columns = ["name", "age", "country"]
    emails_df = customers_df.select("customer_id", email.alias("email")).dropna()
    identities_df = customers_df.select("customer_id", *identity_columns).dropna()
    return _link_to_min_id(emails_df, ["email"]).unionByName(
        _link_to_min_id(identities_df, identity_columns)
    )


def find_linked_account_groups(
    customers_df: DataFrame, audited_orders_df: DataFrame
) -> DataFrame:
    """Return each linked account with its group's totals.

    Groups are the connected components of the edges from ``build_account_links``.
    """
    members_df = connected_components(build_account_links(customers_df)).toDF(
        "customer_id", "group_id"
    )
    group_totals_df = (
        members_df.join(
            aggregate_order_totals(audited_orders_df, "customer_id"),
            "customer_id",
            "left",
        )
        .groupBy("group_id")
        .agg(
            count("*").alias("group_size"),
            coalesce_zero(F.sum("total_orders")).alias("group_orders"),
            total("leakage").alias("group_leakage_usd"),
        )
    )
    return join_lookup(members_df, group_totals_df, ["group_id"]).select(
        "customer_id", *group_totals_df.columns
    )


def _link_to_min_id(accounts_df: DataFrame, match_keys: list[str]) -> DataFrame:
    shared_keys_df = (
        accounts_df.groupBy(match_keys)
        .agg(
            F.min("customer_id").alias("smallest"),
            F.max("customer_id").alias("largest"),
        )
        .filter(col("smallest") != col("largest"))
    )
    return join_lookup(accounts_df, shared_keys_df, match_keys, "inner").select(
        "customer_id", "smallest"
    )


def _filter_orders_with_customer_and_time(orders_df: DataFrame) -> DataFrame:
    return orders_df.filter(
        col("customer_id").isNotNull() & col("order_time").isNotNull()
    )
