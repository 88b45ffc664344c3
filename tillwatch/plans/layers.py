"""Derive the silver and gold tables from the bronze layer."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators import gold, silver, totals
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy
from tillwatch.scale.lineage import materialize
from tillwatch.sources.tables import Bronze

VIEW_NAMES = (
    "silver_orders",
    "silver_order_items",
    "silver_products",
    "silver_customers",
    "gold_revenue_leakage_summary",
    "gold_product_revenue_leakage",
    "gold_discount_abuse_analysis",
    "gold_customer_risk_profile",
    "gold_margin_performance",
    "gold_customer_leakage_ranked",
)


class Layers:
    """Silver and gold tables derived from bronze, exposed as the attributes in ``VIEW_NAMES``.

    The ranking scans its input more than once, so that input is materialized on first access.
    With ``share_totals``, the per-product and per-customer totals are also materialized, so the
    gold tables built on them share a single aggregation of order items and of orders.
    """

    def __init__(
        self,
        bronze: Bronze,
        policy: AuditPolicy = DEFAULT_POLICY,
        analysis_date: date | None = None,
        *,
        share_totals: bool = False,
    ):
        self.bronze = bronze
        self.policy = policy
        self._analysis_date = analysis_date
        self._share_totals = share_totals

    @cached_property
    def silver_orders(self) -> DataFrame:
        return silver.audit_orders(self.bronze.orders, self.policy)

    @cached_property
    def silver_order_items(self) -> DataFrame:
        return silver.audit_order_items(self.bronze.order_items, self.policy)

    @cached_property
    def silver_products(self) -> DataFrame:
        return silver.audit_products(self.bronze.products, self.policy)

    @cached_property
    def silver_customers(self) -> DataFrame:
        return silver.select_customer_columns(self.bronze.customers)

    @cached_property
    def gold_revenue_leakage_summary(self) -> DataFrame:
        grand_totals = totals.aggregate_line_totals(self.silver_order_items)
        if self._share_totals:
            grand_totals = self.product_totals.agg(
                *(F.sum(c).alias(c) for c in grand_totals.columns)
            )
        return gold.build_leakage_summary(grand_totals, self._analysis_date)

    @cached_property
    def gold_product_revenue_leakage(self) -> DataFrame:
        return gold.build_product_leakage(self._catalog_totals)

    @cached_property
    def gold_margin_performance(self) -> DataFrame:
        return gold.build_margin_performance(self._catalog_totals)

    @cached_property
    def gold_discount_abuse_analysis(self) -> DataFrame:
        channel_totals = totals.aggregate_order_totals(self.silver_orders, "source")
        return gold.discount_abuse(channel_totals, policy=self.policy)

    @cached_property
    def gold_customer_risk_profile(self) -> DataFrame:
        return gold.build_risk_profile(self._account_totals, self.policy)

    @cached_property
    def gold_customer_leakage_ranked(self) -> DataFrame:
        return gold.build_leakage_ranking(self.customer_leakage, self.policy)

    @cached_property
    def customer_leakage(self) -> DataFrame:
        """Order count, revenue and leakage per customer, materialized as input to the ranking."""
        return materialize(gold.customer_leakage(self._account_totals))

    @cached_property
    def leakage_standings(self) -> DataFrame:
        """The leakage ranking with one row per group of tied customers."""
        return gold.leakage_standings(
            gold.customer_leakage(self._account_totals), self.policy
        )

    @cached_property
    def product_totals(self) -> DataFrame:
        """Order item totals per product ID, including unmatched and null IDs."""
        item_totals = totals.aggregate_line_totals(
            self.silver_order_items, "product_id"
        )
        return materialize(item_totals) if self._share_totals else item_totals

    @cached_property
    def customer_totals(self) -> DataFrame:
        """Order totals per customer ID, including unmatched and null IDs."""
        order_totals = totals.aggregate_order_totals(self.silver_orders, "customer_id")
        return materialize(order_totals) if self._share_totals else order_totals

    @cached_property
    def _catalog_totals(self) -> DataFrame:
        return totals.join_catalog(self.product_totals, self.bronze.products)

    @cached_property
    def _account_totals(self) -> DataFrame:
        return totals.join_customers(self.customer_totals, self.bronze.customers)
