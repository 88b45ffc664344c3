"""Spark SQL definitions of the silver and gold layers, since catalog views must be SQL text.

Each query mirrors the plan and arithmetic of the corresponding operator in ``operators.silver``
or ``operators.gold``. See those modules for details.
"""

from datetime import date

from tillwatch.functions import rules
from tillwatch.policy import AuditPolicy
from tillwatch.scale.windows import RANK_BUCKET_WIDTH_USD

# Most customers tie at zero leakage. A view cannot measure skew up front, so always salt that key.
_NUM_TIE_SALT_BUCKETS = 256


def build_silver_view_sql(database: str, policy: AuditPolicy) -> dict[str, str]:
    """Return the SQL for the four silver views over the bronze tables, keyed by view name."""
    return {
        "silver_order_items": f"""
            SELECT *, unit_price_usd * quantity AS expected_linetotal_usd,
                expected_linetotal_usd - line_total_usd AS line_total_diff_usd,
                CASE WHEN abs(line_total_diff_usd) > {policy.tolerance_usd}BD
                    THEN '{rules.PRICE_MISMATCH}' ELSE '{rules.PASSED}' END AS price_status
            FROM {database}.bronze_order_items
        """,
        "silver_orders": f"""
            SELECT *, subtotal_usd * (1 - discount_pct * 0.01) AS expected_tota_usd,
                expected_tota_usd - total_usd AS discount_diff_usd,
                CASE WHEN discount_pct < 0 OR discount_pct > {policy.allowed_discount_pct}BD
                        THEN '{rules.INVALID_DISCOUNT}'
                    WHEN discount_diff_usd > {policy.tolerance_usd}BD
                        THEN '{rules.DISCOUNT_MISMATCH}'
                    ELSE '{rules.PASSED}' END AS discount_status
            FROM {database}.bronze_orders
        """,
        "silver_products": f"""
            SELECT *, price_usd - cost_usd AS expected_margin,
                expected_margin - margin_usd AS margin_diff_usd,
                CASE WHEN expected_margin < 0 THEN '{rules.NEGATIVE_MARGIN}'
                    WHEN abs(margin_diff_usd) > {policy.tolerance_usd}BD
                        THEN '{rules.MARGIN_MISMATCH}'
                    ELSE '{rules.MARGIN_PASSED}' END AS margin_status
            FROM {database}.bronze_products
        """,
        "silver_customers": f"SELECT * FROM {database}.bronze_customers",
    }


def build_gold_view_sql(
    database: str, policy: AuditPolicy, analysis_date: date | None
) -> dict[str, str]:
    """Return the SQL for the six gold views over the silver views, keyed by view name."""
    date_expr = f"DATE '{analysis_date}'" if analysis_date else "current_date()"
    line_aggs = "sum(expected_linetotal_usd) AS due, sum(line_total_usd) AS billed"
    product_totals = f"""(
        SELECT product_id, product_name, product_category, units * copies AS units,
            due * copies AS due, billed * copies AS billed, unit_costs * sold.units AS cost
        FROM (
            SELECT product_id, name AS product_name, category AS product_category,
                count(*) AS copies, sum(cost_usd) AS unit_costs
            FROM {database}.silver_products GROUP BY ALL
        ) JOIN (
            SELECT product_id, sum(quantity) AS units, {line_aggs}
            FROM {database}.silver_order_items GROUP BY ALL
        ) AS sold USING (product_id)
    )"""
    account_totals = f"""(
        SELECT customer_id, country, total_orders * copies AS total_orders,
            flagged * copies AS flagged, billed * copies AS billed,
            discount_value * copies AS discount_value, leakage * copies AS leakage
        FROM (
            SELECT customer_id, country, count(*) AS copies
            FROM {database}.silver_customers GROUP BY ALL
        ) JOIN {_order_totals_sql(database, "customer_id")} USING (customer_id)
    )"""
    return {
        "gold_revenue_leakage_summary": f"""
            SELECT {date_expr} AS analysis_date, {_round_sql("due")} AS total_expected_revenue,
                {_round_sql("billed")} AS total_realized_revenue,
                {_round_sql("due - billed")} AS revenue_diff,
                {_percent_sql("due - billed", "billed")} AS revenue_leakage_pct
            FROM (SELECT {line_aggs} FROM {database}.silver_order_items)
        """,
        "gold_product_revenue_leakage": f"""
            SELECT product_id, product_name, product_category, units AS total_unit_sold,
                {_round_sql("due")} AS expected_revenue, {_round_sql("billed")} AS realized_revenue,
                {_round_sql("due - billed")} AS revenue_leakage,
                {_percent_sql("due - billed", "due")} AS revenue_leakage_pct
            FROM {product_totals}
        """,
        "gold_discount_abuse_analysis": f"""
            SELECT source, total_orders,
                CAST({_divide_sql("points", "discounts")} AS decimal(5,2)) AS avg_discount_pct,
                {_round_sql("discount_value")} AS total_discount_value_usd,
                {_round_sql("leakage")} AS discount_leakage_usd,
                CASE WHEN points > discounts * {policy.abuse_mean_discount_pct}BD
                        OR leakage > {policy.abuse_leakage_usd}BD
                    THEN '{rules.YES}' ELSE '{rules.NO}' END AS discount_abuse_flag
            FROM {_order_totals_sql(database, "source")}
        """,
        "gold_customer_risk_profile": f"""
            SELECT customer_id, country, total_orders, {_round_sql("billed")} AS total_revenue,
                {_round_sql("discount_value")} AS total_discount_received,
                flagged AS discount_mismatch_count, {_round_sql("leakage")} AS total_dis_leakage,
                {_percent_sql("leakage", "billed")} AS leakage_pct_of_revenue,
                CASE WHEN leakage > {policy.high_risk_leakage_usd}BD
                        AND total_orders > {policy.high_risk_orders} THEN '{rules.HIGH}'
                    WHEN leakage >= {policy.medium_risk_leakage_usd}BD
                        AND leakage <= {policy.high_risk_leakage_usd}BD THEN '{rules.MEDIUM}'
                    ELSE '{rules.LOW}' END AS risk_category
            FROM {account_totals}
        """,
        "gold_margin_performance": f"""
            SELECT product_id, product_name, product_category, units AS total_units_sold,
                {_round_sql("billed")} AS total_revenue, {_round_sql("cost")} AS total_cost,
                {_round_sql("billed - cost")} AS gross_profit,
                {_percent_sql("billed - cost", "billed")} AS gross_margin_pct
            FROM {product_totals}
        """,
        "gold_customer_leakage_ranked": _ranking_sql(account_totals, policy),
    }


def _order_totals_sql(database: str, group_key: str) -> str:
    return f"""(
        SELECT {group_key}, count(*) AS total_orders,
            count_if(discount_status != '{rules.PASSED}') AS flagged, sum(total_usd) AS billed,
            sum(discount_pct) AS points, count(discount_pct) AS discounts,
            sum(subtotal_usd * (discount_pct * 0.01)) AS discount_value,
            sum(discount_diff_usd) AS leakage
        FROM {database}.silver_orders GROUP BY ALL
    )"""


def _ranking_sql(account_totals: str, policy: AuditPolicy) -> str:
    num_salts = f"if(total_leakage = 0, {_NUM_TIE_SALT_BUCKETS}, 1)"
    return f"""
        WITH customers AS (
            SELECT customer_id, country, total_orders, {_round_sql("billed")} AS total_revenue,
                {_round_sql("leakage")} AS total_leakage, pmod(hash(customer_id), {num_salts}) AS salt
            FROM {account_totals}
        ), amounts AS (
            SELECT country, total_leakage, floor(total_leakage / {RANK_BUCKET_WIDTH_USD}) AS part,
                count(*) AS ties
            FROM customers GROUP BY country, total_leakage
        ), parts AS (
            SELECT country, part, greatest(sum(size) OVER (PARTITION BY country) - 1, 1) AS others,
                sum(size) OVER (PARTITION BY country ORDER BY part DESC) - size AS above
            FROM (SELECT country, part, sum(ties) AS size FROM amounts GROUP BY ALL)
        ), within_parts AS (
            SELECT *, sum(ties) OVER (PARTITION BY country, part ORDER BY total_leakage DESC) - ties
                AS above
            FROM amounts
        ), places AS (
            SELECT own.country, total_leakage, others, own.above + parts.above AS ahead,
                explode(sequence(0, {num_salts} - 1)) AS salt
            FROM within_parts AS own
            JOIN parts ON own.country <=> parts.country AND own.part <=> parts.part
        )
        SELECT customer_id, own.country, total_orders, total_revenue, own.total_leakage,
            ahead + 1 AS leakage_rank_in_country,
            CAST({_percent_sql("ahead", "others")} AS double) AS leakage_percentile,
            CASE WHEN ahead * 100 >= others * {policy.high_band_percentile} THEN '{rules.HIGH}'
                WHEN ahead * 100 >= others * {policy.medium_band_percentile} THEN '{rules.MEDIUM}'
                ELSE '{rules.LOW}' END AS risk_category
        FROM customers AS own JOIN places ON own.country <=> places.country
            AND own.total_leakage <=> places.total_leakage AND own.salt = places.salt
    """


def _round_sql(amount: str) -> str:
    return f"CAST(round({amount}, 2) AS decimal(38,2))"


def _divide_sql(dividend: str, divisor: str) -> str:
    scaled = f"CAST({dividend} AS decimal(38,6)) * 1000"
    truncated = f"{scaled} - try_mod({scaled}, {divisor})"
    return _round_sql(f"try_divide({truncated}, {divisor}) * 0.001")


def _percent_sql(numerator: str, denominator: str) -> str:
    return _divide_sql(f"CAST({numerator} AS decimal(38,6)) * 100", denominator)
