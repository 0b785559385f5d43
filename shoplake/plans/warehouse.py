"""Wiring of the warehouse's tables.

``Warehouse`` names every table once and builds it from its inputs on first
use. Building is lazy: each method returns a DataFrame whose plan reaches
back to the input tables, so a report's whole lineage is one Catalyst plan
with filters and column pruning pushed to the scans. Reusing the same
DataFrame object for a table lets Spark reuse its shuffles within a query.
Jobs that must not recompute (model calls, merges) write their results and
read them back.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shoplake.plans import enrich, gold, silver
from shoplake.sources.layouts import DELTA_TABLES, RAW_TABLES
from shoplake.sources.tables import read_table


class Warehouse:
    """All tables of one warehouse build over the input tables in ``data_dir``.

    ``now`` stamps the rows; without it, the current time does.
    """

    def __init__(self, spark: SparkSession, data_dir: str, now: dt.datetime | None = None,
                 months: int = 24):
        self.spark = spark
        self.data_dir = data_dir
        self.now = now
        self.months = months

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def raw(self, entity: str) -> DataFrame:
        return self.table(RAW_TABLES[entity])

    def deltas(self, entity: str) -> DataFrame:
        return self.table(DELTA_TABLES[entity])

    @cached_property
    def model_replies(self) -> DataFrame:
        return self.table("model_replies")

    @cached_property
    def warehouse_jobs(self) -> DataFrame:
        return self.table("warehouse_jobs")

    @cached_property
    def column_registry(self) -> DataFrame:
        return self.table("column_registry")

    @cached_property
    def revenue_targets(self) -> DataFrame:
        return self.table("revenue_targets")

    # silver
    @cached_property
    def stg_customers(self) -> DataFrame:
        return silver.stg_customers(self.raw("customers"), self.now)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return silver.stg_orders(self.raw("orders"), self.now)

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return silver.stg_order_items(self.raw("order_items"), self.now)

    @cached_property
    def stg_products(self) -> DataFrame:
        return silver.stg_products(self.raw("products"), self.now)

    # gold
    @cached_property
    def dim_customers(self) -> DataFrame:
        return gold.dim_customers(self.stg_customers, self.stg_orders, self.now)

    @cached_property
    def dim_customers_analyst(self) -> DataFrame:
        return gold.dim_customers_analyst(self.dim_customers)

    @cached_property
    def dim_products(self) -> DataFrame:
        return gold.dim_products(self.stg_products, self.now)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return gold.fct_orders(self.stg_orders, self.stg_order_items, self.now)

    @cached_property
    def mart_revenue_summary(self) -> DataFrame:
        return gold.mart_revenue_summary(self.stg_orders, self.now)

    @cached_property
    def top_category(self) -> DataFrame:
        return gold.top_category(self.fct_orders, self.stg_order_items, self.dim_products)

    @cached_property
    def mart_executive_summary(self) -> DataFrame:
        return gold.mart_executive_summary(self.dim_customers_analyst, self.fct_orders, self.top_category, self.now)

    @cached_property
    def rpt_cco_dashboard(self) -> DataFrame:
        return gold.rpt_cco_dashboard(self.fct_orders, self.dim_customers_analyst, self.months)

    @cached_property
    def rpt_cpo_dashboard(self) -> DataFrame:
        return gold.rpt_cpo_dashboard(self.stg_order_items, self.fct_orders, self.dim_products, self.product_upsell,
                                      self.months)

    # enrichment
    @cached_property
    def customer_prompts(self) -> DataFrame:
        return enrich.customer_prompts(self.dim_customers_analyst)

    @cached_property
    def product_prompts(self) -> DataFrame:
        return enrich.product_prompts(self.dim_products)

    @cached_property
    def reply_fields(self) -> DataFrame:
        return enrich.reply_fields(self.model_replies)

    @cached_property
    def customer_ai_raw(self) -> DataFrame:
        return enrich.customer_ai_raw(self.dim_customers_analyst, self.model_replies)

    @cached_property
    def customer_concierge(self) -> DataFrame:
        return enrich.customer_concierge(self.customer_ai_raw, self.now)

    @cached_property
    def product_upsell(self) -> DataFrame:
        return enrich.product_upsell(self.dim_products, self.model_replies, self.now)

    @cached_property
    def ai_enriched_profiles(self) -> DataFrame:
        return enrich.ai_enriched_profiles(self.dim_customers, self.customer_concierge, self.top_category)

    @cached_property
    def mart_executive_summary_enriched(self) -> DataFrame:
        return enrich.mart_executive_summary_enriched(self.mart_executive_summary, self.customer_concierge)

    @cached_property
    def enrichment_health(self) -> DataFrame:
        return enrich.enrichment_health(self.customer_ai_raw, self.dim_products, self.model_replies)

    @cached_property
    def enrichment_retry_targets(self) -> DataFrame:
        return enrich.enrichment_retry_targets(self.customer_prompts, self.product_prompts, self.model_replies)
