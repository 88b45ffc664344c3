"""Reports built on the gold tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, struct

from tillwatch.functions.money import safe_percent, safe_divide, round_amount
from tillwatch.functions.rules import HIGH
from tillwatch.operators.gold import ACCOUNT_KEY, PRODUCT_KEY
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy
from tillwatch.scale.joins import join_null_safe


def filter_high_risk(customers: DataFrame) -> DataFrame:
    """Filter a risk profile or leakage ranking to customers in the High risk category."""
    return customers.filter(col("risk_category") == HIGH)


def high_risk_customers(risk_profile: DataFrame) -> DataFrame:
    """Return the High tier of the risk profile, sorted by leakage in descending order."""
    return filter_high_risk(risk_profile).orderBy(
        desc("total_dis_leakage"), *ACCOUNT_KEY
    )


def get_loss_making_products(margins: DataFrame) -> DataFrame:
    """Return products with a negative gross profit."""
    return margins.filter(col("gross_profit") < 0)


def low_margin_products(
    margins: DataFrame, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return products with a gross margin below ``policy.low_margin_pct``, lowest first."""
    return (
        margins.filter(col("gross_margin_pct") < policy.low_margin_pct)
        .orderBy("gross_margin_pct", *PRODUCT_KEY)
        .select("product_name", "product_category", "total_revenue", "gross_margin_pct")
    )


def get_margin_distribution(margins: DataFrame) -> DataFrame:
    """Return a single row with the minimum, maximum and unweighted mean gross margin."""
    margin = col("gross_margin_pct")
    return margins.agg(
        F.min(margin).alias("min_margin"),
        F.max(margin).alias("max_margin"),
        safe_divide(F.sum(margin), count(margin)).alias("avg_margin"),
    )


def top_profit_products(margins: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by gross profit, breaking ties by lowest product id."""
    top_products = margins.orderBy(desc("gross_profit"), *PRODUCT_KEY).limit(top_n)
    return top_products.select("product_name", "gross_profit")


def reconcile_revenue(margins: DataFrame, product_totals: DataFrame) -> DataFrame:
    """Compare total product-level (gold) revenue with total line-level (silver) revenue.

    Missing or duplicate catalog products make the totals differ. ``product_totals`` is the output
    of ``aggregate_line_totals`` for all product ids, before the join to the catalog.
    """
    gold_revenue = margins.select(col("total_revenue").alias("gold_revenue"))
    silver_revenue = product_totals.select(col("billed").alias("silver_revenue"))
    combined = gold_revenue.unionByName(silver_revenue, allowMissingColumns=True)
    return combined.agg(
        *(round_amount(F.sum(column)).alias(column) for column in combined.columns)
    )


def risk_distribution_by_country(standings: DataFrame) -> DataFrame:
    """Count customers per country and risk band from the output of ``leakage_standings``."""
    keys = ["country", "risk_category"]
    customer_count = F.sum("customer_count")
    return (
        standings.groupBy(keys)
        .agg(customer_count.alias("customer_count"))
        .orderBy(keys)
    )


def high_revenue_high_risk_customers(
    ranking: DataFrame, customers: DataFrame | None = None
) -> DataFrame:
    """Return customers in the High band whose revenue is above the mean of all ranked customers.

    Pass the ``customers`` that the ranking was built from to avoid recomputing it for the mean.
    """
    revenue = col("total_revenue")
    sum_and_count = struct(
        F.sum(revenue).alias("revenue"), count(revenue).alias("customers")
    )
    overall_totals = (
        (ranking if customers is None else customers).agg(sum_and_count).scalar()
    )
    return (
        filter_high_risk(ranking)
        .filter(revenue * overall_totals["customers"] > overall_totals["revenue"])
        .orderBy(desc("total_leakage"), *ACCOUNT_KEY)
        .select(
            "customer_id",
            revenue,
            "total_leakage",
            "leakage_percentile",
            "risk_category",
        )
    )


def leakage_percentile_range(ranking: DataFrame) -> DataFrame:
    """Return a single row with the minimum and maximum percentile of a ranking or its standings."""
    percentile = col("leakage_percentile")
    return ranking.agg(
        F.min(percentile).alias("min_percentile"),
        F.max(percentile).alias("max_percentile"),
    )


def top_leaking_products_by_category(
    product_leakage: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each category's ``top_n`` under-billed products and their share of its under-billing."""
    leakage = col("revenue_leakage")
    under_billed = product_leakage.filter(leakage > 0)
    category_totals = under_billed.groupBy("product_category").agg(
        F.sum(leakage).alias("category_loss")
    )
    # When a window only computes a filtered row number, Spark applies a per-task top-N limit before
    # the shuffle. Summing over the same window would send an entire category to one task.
    rank_window = Window.partitionBy("product_category").orderBy(
        leakage.desc(), "product_id", "product_name"
    )
    top_products = under_billed.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= top_n)
    return join_null_safe(top_products, category_totals, ["product_category"]).select(
        "product_category",
        col("place").cast("long").alias("leakage_position"),
        "product_id",
        "product_name",
        leakage,
        safe_percent(leakage, col("category_loss")).alias("category_share_pct"),
    )
