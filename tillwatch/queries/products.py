"""Product pricing and profitability queries."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import baskets, pricing, reconciliation, reports
from tillwatch.queries import sql
from tillwatch.queries.inputs import open_layers
from tillwatch.queries.layers import GOLD_PRODUCT_REVENUE_LEAKAGE_SQL
from tillwatch.sources.tables import read_bronze


def catalog_price_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue lost or gained per product from sales below or above list price."""
    bronze = read_bronze(spark, data_dir)
    return pricing.compute_list_price_deviations(bronze.order_items, bronze.products)


CATALOG_PRICE_DEVIATION_SQL = f"""
SELECT product_id, list_price_usd, count(*) AS line_count,
    count(*) FILTER (markdown > 0.01) AS lines_below,
    count(*) FILTER (markdown < -0.01) AS lines_above,
    {sql.total("if(markdown > 0.01, markdown * quantity, NULL)")} AS below_list_usd,
    {sql.total("if(markdown < -0.01, -markdown * quantity, NULL)")} AS above_list_usd
FROM (
    SELECT *, (list_price_usd - unit_price_usd)::DECIMAL(21,2) AS markdown
    FROM bronze_order_items
    JOIN (SELECT product_id, max(price_usd) AS list_price_usd FROM bronze_products GROUP BY ALL)
        USING (product_id)
)
WHERE markdown IS NOT NULL AND quantity > 0
GROUP BY ALL
"""


def net_margin_after_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net profit per product after allocating order discounts to order lines."""
    bronze = read_bronze(spark, data_dir)
    return reconciliation.compute_net_margins(
        bronze.orders, bronze.order_items, bronze.products
    )


NET_MARGIN_AFTER_DISCOUNTS_SQL = f"""
SELECT product_id, gross AS gross_revenue, {sql.round_to_cents("net")} AS net_revenue, cost AS total_cost,
    {sql.round_to_cents("net - cost")} AS net_profit, {sql.percent("net - cost", "net")} AS net_margin_pct
FROM (
    SELECT product_id, sum(line_total_usd) AS gross, sum({sql.LINE_COST}) AS cost,
        sum(line_total_usd * (100 - coalesce(discount, 0)) * 0.01) AS net
    FROM bronze_order_items
    JOIN (SELECT product_id, max(cost_usd) AS cost_usd FROM bronze_products GROUP BY ALL)
        USING (product_id)
    LEFT JOIN (
        SELECT order_id, max(discount_pct) AS discount FROM bronze_orders
        WHERE discount_pct BETWEEN 0 AND 100 GROUP BY ALL
    ) USING (order_id)
    GROUP BY ALL
)
"""


def top_leaking_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most under-billed products per category, with their share of its leakage."""
    leakage = open_layers(spark, data_dir).gold_product_revenue_leakage
    return reports.top_leaking_products_by_category(leakage)


TOP_LEAKING_PRODUCTS_BY_CATEGORY_SQL = f"""
SELECT product_category, leakage_position, product_id, product_name, revenue_leakage,
    {sql.percent("revenue_leakage", "category_loss")} AS category_share_pct
FROM (
    SELECT *, sum(revenue_leakage) OVER category AS category_loss,
        row_number() OVER (
            category ORDER BY revenue_leakage DESC, product_id, product_name NULLS FIRST
        ) AS leakage_position
    FROM ({GOLD_PRODUCT_REVENUE_LEAKAGE_SQL}) WHERE revenue_leakage > 0
    WINDOW category AS (PARTITION BY product_category)
)
WHERE leakage_position <= 10
"""


def unit_price_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's typical selling price by iteratively clipping outliers."""
    return pricing.clip_price_outliers(read_bronze(spark, data_dir).order_items)


def loss_leader_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether profit from co-purchased items offsets each loss-making product's loss."""
    bronze = read_bronze(spark, data_dir)
    return baskets.find_loss_leaders(bronze.order_items, bronze.products)


LOSS_LEADER_BASKETS_SQL = f"""
WITH entries AS (
    SELECT order_id, product_id, sum(line_total_usd - {sql.LINE_COST}) AS profit
    FROM bronze_order_items
    JOIN (SELECT product_id, max(cost_usd) AS cost_usd FROM bronze_products GROUP BY ALL)
        USING (product_id)
    WHERE order_id IS NOT NULL GROUP BY ALL HAVING profit IS NOT NULL
), leaders AS (
    SELECT product_id, sum(profit) AS own_profit_usd, count(*) AS basket_count,
        count(*) FILTER (size = 1) AS solo_baskets
    FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS size FROM entries)
    GROUP BY ALL HAVING own_profit_usd < 0
), companions AS (
    SELECT own.product_id, other.product_id AS companion, count(*) AS shared,
        sum(other.profit) AS profit
    FROM entries AS own JOIN entries AS other USING (order_id)
    WHERE own.product_id <> other.product_id AND own.product_id IN (SELECT product_id FROM leaders)
    GROUP BY ALL
)
SELECT leaders.*, {sql.total("profit")} AS companion_profit_usd,
    any_value(own_profit_usd) + companion_profit_usd > 0 AS pays_off,
    first(companion ORDER BY shared DESC, companion) AS top_companion_id,
    coalesce(max(shared), 0) AS shared_baskets
FROM leaders LEFT JOIN companions USING (product_id) GROUP BY 1, 2, 3, 4
"""
