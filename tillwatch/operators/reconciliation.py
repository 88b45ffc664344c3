"""Cross-table reconciliation of orders against their lines, customers and the product catalog.

Duplicate ids never cause join fan-out here: the lookup side is reduced to one row per join key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, when

from tillwatch.functions.clock import to_day, to_month_start
from tillwatch.functions.money import (
    percent_to_fraction,
    coalesce_zero,
    safe_percent,
    round_amount,
    total,
)
from tillwatch.functions.rules import first_matching_label
from tillwatch.functions.text import normalize_case_and_padding
from tillwatch.operators.pricing import get_list_prices
from tillwatch.operators.silver import audit_order_items
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy
from tillwatch.scale.joins import find_hot_keys, join_lookup


def find_subtotal_mismatches(
    orders: DataFrame, items: DataFrame, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return order rows whose subtotal differs from, or cannot be compared with, their line sum."""
    line_totals = items.groupBy("order_id").agg(
        count("*").alias("line_count"),
        round_amount(F.sum("line_total_usd")).alias("lines_total_usd"),
    )
    subtotal_diff = col("lines_total_usd") - col("subtotal_usd")
    status_conditions = {
        "no_lines": col("line_count").isNull(),
        "not_comparable": subtotal_diff.isNull(),
        "under_billed": subtotal_diff > policy.tolerance_usd,
        "over_billed": subtotal_diff < -policy.tolerance_usd,
    }
    compared = join_lookup(
        orders.select("order_id", "subtotal_usd"), line_totals, ["order_id"]
    ).select(
        "order_id",
        "subtotal_usd",
        coalesce_zero("line_count").alias("line_count"),
        "lines_total_usd",
        round_amount(subtotal_diff).alias("subtotal_diff_usd"),
        first_matching_label(status_conditions).alias("status"),
    )
    return compared.filter(col("status").isNotNull())


def compute_revenue_gap_by_product(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute how much each missing or duplicate catalog id under- or overstates gold revenue."""
    product_sales = items.groupBy("product_id").agg(
        count("*").alias("line_count"), total("line_total_usd").alias("silver_revenue")
    )
    catalog_counts = products.groupBy("product_id").count()
    catalog_rows = coalesce_zero("count")
    return (
        product_sales.join(catalog_counts, "product_id", "left")
        .filter(catalog_rows != 1)
        .select(
            "product_id",
            catalog_rows.alias("catalog_rows"),
            "line_count",
            "silver_revenue",
            round_amount((catalog_rows - 1) * col("silver_revenue")).alias("gap_usd"),
        )
    )


def build_revenue_waterfall(
    audited_orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return monthly revenue at six stages, from list value down to the amount billed.

    Lines are assigned to the month of their order's earliest timestamp. Products without a list
    price fall back to the charged price. Rows without a timestamp are grouped under a null month.
    """
    orders_with_month = audited_orders.withColumn(
        "order_month", to_month_start("order_time")
    )
    order_months = orders_with_month.groupBy("order_id").agg(
        F.min("order_month").alias("order_month")
    )
    monthly_sales = (
        audit_order_items(join_lookup(items, order_months, ["order_id"]))
        .groupBy("order_month", "product_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum("expected_linetotal_usd").alias("priced_usd"),
            F.sum("line_total_usd").alias("lines_billed_usd"),
        )
    )
    line_stages = monthly_sales.join(
        get_list_prices(products), "product_id", "left"
    ).select(
        "order_month",
        coalesce(col("units") * col("list_price_usd"), "priced_usd").alias(
            "list_value_usd"
        ),
        "priced_usd",
        "lines_billed_usd",
    )
    order_stages = orders_with_month.groupBy("order_month").agg(
        F.sum("subtotal_usd").alias("subtotals_usd"),
        F.sum("expected_tota_usd").alias("discounted_usd"),
        F.sum("total_usd").alias("billed_usd"),
    )
    stages = line_stages.unionByName(order_stages, allowMissingColumns=True)
    return stages.groupBy("order_month").agg(
        *(total(stage).alias(stage) for stage in stages.drop("order_month").columns)
    )


def compute_net_margins(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute profit per catalog product after allocating each order's discount to its lines.

    Conflicting duplicates are resolved conservatively, using each order's highest in-range discount
    and each product's highest cost.
    """
    discount = col("discount_pct")
    order_discounts = (
        orders.filter((discount > 0) & (discount <= policy.possible_discount_pct))
        .groupBy("order_id")
        .agg(F.max(discount).alias("discount_pct"))
    )
    lines = items.select("order_id", "product_id", "quantity", "line_total_usd")
    product_sales = (
        join_lookup(lines, order_discounts, ["order_id"])
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum("line_total_usd").alias("gross"),
            F.sum(col("line_total_usd") * percent_to_fraction(discount)).alias(
                "given_away"
            ),
        )
    )
    unit_costs = products.groupBy("product_id").agg(
        F.max("cost_usd").alias("unit_cost")
    )
    net_revenue = col("gross") - coalesce_zero("given_away")
    total_cost = col("unit_cost") * col("units")
    return product_sales.join(unit_costs, "product_id").select(
        "product_id",
        round_amount("gross").alias("gross_revenue"),
        round_amount(net_revenue).alias("net_revenue"),
        round_amount(total_cost).alias("total_cost"),
        round_amount(net_revenue - total_cost).alias("net_profit"),
        safe_percent(net_revenue - total_cost, net_revenue).alias("net_margin_pct"),
    )


def find_customer_inconsistencies(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return orders that predate the customer's signup or match none of the customer's countries."""
    normalized_country = normalize_case_and_padding("country").alias("place")
    customer_orders = orders.filter(col("customer_id").isNotNull()).select(
        "order_id",
        "customer_id",
        normalized_country,
        to_day("order_time").alias("order_date"),
    )
    customer_lookup = customers.groupBy("customer_id").agg(
        F.min("signup_date").alias("signup_date"),
        F.min(normalized_country).alias("first_home"),
    )
    is_before_signup = col("order_date") < col("signup_date")
    country_differs = col("place") != col("first_home")
    # Most orders match the first country, so only the rest are shuffled again to check the others.
    candidates = join_lookup(
        customer_orders, customer_lookup, ["customer_id"], "inner"
    ).filter(is_before_signup | country_differs)

    join_keys = ["customer_id", "place"]
    customer_countries = customers.select(
        "customer_id", normalized_country, lit(True).alias("at_home")
    ).distinct()
    issues = array(
        when(country_differs & col("at_home").isNull(), "country_differs"),
        when(is_before_signup, "before_signup"),
    )
    return (
        join_lookup(
            candidates,
            customer_countries,
            join_keys,
            hot=find_hot_keys(customer_orders, join_keys),
        )
        .select("order_id", "customer_id", explode(issues).alias("issue"))
        .filter(col("issue").isNotNull())
        .distinct()
    )
