"""Full refresh: rebuild every table from the raw feeds, then replay the late files.

Tables are written in dependency order and read back before later stages
use them, so each stage starts from stored data rather than recomputing its
inputs, and a lost executor only costs the stage it was running. Model
replies are recorded data here; callers that generate replies write them
first and pass their folder as the replies table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans import enrich, gold, merge, silver
from shoplake.sources.layouts import FEED_COLUMNS
from shoplake.sources.tables import read_table, write_table

# Storage layout of the written tables: (partition columns, sort columns).
LAYOUTS = {
    "fct_orders": (["order_month"], ["customer_id", "status"]),
    "mart_revenue_summary": (["summary_date"], ["country"]),
    "dim_customers": ([], ["customer_segment", "country"]),
    "dim_products": ([], ["category", "brand"]),
    "mart_executive_summary": ([], ["customer_segment", "churn_risk", "country"]),
}


def _write(spark: SparkSession, df: DataFrame, out_dir: str, name: str, written: dict) -> DataFrame:
    path = f"{out_dir}/{name}"
    parts, sort = LAYOUTS.get(name, ([], []))
    if "order_month" in parts:
        df = df.withColumn("order_month", F.date_format("order_date", "yyyy-MM"))
    write_table(df, path, partition_by=parts or None, sort_by=sort or None)
    # Partition columns come back last, so the table's own order is restored.
    stored = spark.read.parquet(path).select([c for c in df.columns if c != "order_month"])
    written[name] = path
    return stored


def _gold(spark, s_customers, s_orders, s_items, s_products, replies, out_dir, now, written, suffix=""):
    w = lambda df, name: _write(spark, df, out_dir, name + suffix, written)
    dim_c = w(gold.dim_customers(s_customers, s_orders, now), "dim_customers")
    analyst = w(gold.dim_customers_analyst(dim_c), "dim_customers_analyst")
    dim_p = w(gold.dim_products(s_products, now), "dim_products")
    fct = w(gold.fct_orders(s_orders, s_items, now), "fct_orders")
    w(gold.mart_revenue_summary(s_orders, now), "mart_revenue_summary")
    top = w(gold.top_category(fct, s_items, dim_p), "top_category")
    mart = w(gold.mart_executive_summary(analyst, fct, top, now), "mart_executive_summary")
    raw_ai = w(enrich.customer_ai_raw(analyst, replies), "customer_ai_raw")
    concierge = w(enrich.customer_concierge(raw_ai, now), "customer_concierge")
    upsell = w(enrich.product_upsell(dim_p, replies, now), "product_upsell")
    w(enrich.ai_enriched_profiles(dim_c, concierge, top), "ai_enriched_profiles")
    w(enrich.mart_executive_summary_enriched(mart, concierge), "mart_executive_summary_enriched")
    w(gold.rpt_cco_dashboard(fct, analyst), "rpt_cco_dashboard")
    w(gold.rpt_cpo_dashboard(s_items, fct, dim_p, upsell), "rpt_cpo_dashboard")


def refresh(spark: SparkSession, data_dir: str, out_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Rebuild silver, gold, enrichment and reports, replay all delta files into silver, rederive gold.

    Returns one row per written table with its folder and row count.
    """
    written: dict[str, str] = {}
    raw = lambda n: read_table(spark, data_dir, n)
    replies = raw("model_replies")
    s_c = _write(spark, silver.stg_customers(raw("raw_customers"), now), out_dir, "stg_customers", written)
    s_o = _write(spark, silver.stg_orders(raw("raw_orders"), now), out_dir, "stg_orders", written)
    s_i = _write(spark, silver.stg_order_items(raw("raw_order_items"), now), out_dir, "stg_order_items", written)
    s_p = _write(spark, silver.stg_products(raw("raw_products"), now), out_dir, "stg_products", written)
    _gold(spark, s_c, s_o, s_i, s_p, replies, out_dir, now, written)

    state = merge.MergeState(f"{out_dir}/_merge_state")
    deltas = {e: raw(t) for e, t in (("customers", "customer_deltas"), ("orders", "order_deltas"),
                                     ("order_items", "order_item_deltas"), ("products", "product_deltas"))}
    _, extra = merge.widen_table(s_c, deltas["customers"], FEED_COLUMNS["customers"] + ["source_file", "landed_at"])
    r_c = merge.merge_deltas(spark, merge.silver_customers_merge(now, extra), s_c, deltas["customers"], state, now,
                             widen_from=deltas["customers"])
    r_o = merge.merge_deltas(spark, merge.silver_orders_merge(now), s_o, deltas["orders"], state, now)
    r_i = merge.merge_deltas(spark, merge.order_items_merge(now), s_i, deltas["order_items"], state, now)
    r_p = merge.merge_deltas(spark, merge.silver_products_merge(now), s_p, deltas["products"], state, now)
    for name, df in (("stg_customers", r_c), ("stg_orders", r_o), ("stg_order_items", r_i), ("stg_products", r_p)):
        written[name + "_replayed"] = merge.current_snapshot(spark, state, merge_entity(name)) or ""
    _gold(spark, r_c.drop(*extra), r_o, r_i, r_p, replies, out_dir, now, written, suffix="_refreshed")

    read = lambda name, path: merge.read_snapshot(spark, path) if name.endswith("_replayed") else spark.read.parquet(path)
    parts = [read(name, path).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), F.lit(path).alias("path"), "rows")
             for name, path in sorted(written.items()) if path]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_entity(silver_name: str) -> str:
    return {"stg_customers": "silver.customers", "stg_orders": "silver.orders", "stg_order_items": "gold.order_items",
            "stg_products": "silver.products"}[silver_name]
