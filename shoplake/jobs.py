"""One entry point per report or job: ``name(spark, data_dir) -> DataFrame``.

``data_dir`` holds the landed input tables as Parquet (``raw_orders.parquet``
and so on). Each function builds its table from the inputs. Jobs with
side effects (merges, streams, the full refresh) write under the session's
shared work folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shoplake.plans import activity, analyses, checked_refresh as checked, dashboards, enrich, governance, merge, operations, paging, people, purchases, quality, rejects, restatements
from shoplake.plans.warehouse import Warehouse
from shoplake.session import new_run_dir, stored, work_dir
from shoplake.sources.tables import append_log
from shoplake.sources.layouts import DELTA_TABLES, RAW_TABLES


def _wh(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse(spark, data_dir)


# Silver and gold -------------------------------------------------------------

def stg_customers(spark, data_dir): return _wh(spark, data_dir).stg_customers
def stg_orders(spark, data_dir): return _wh(spark, data_dir).stg_orders
def stg_order_items(spark, data_dir): return _wh(spark, data_dir).stg_order_items
def stg_products(spark, data_dir): return _wh(spark, data_dir).stg_products
def dim_customers(spark, data_dir): return _wh(spark, data_dir).dim_customers
def dim_customers_analyst(spark, data_dir): return _wh(spark, data_dir).dim_customers_analyst
def dim_products(spark, data_dir): return _wh(spark, data_dir).dim_products
def fct_orders(spark, data_dir): return _wh(spark, data_dir).fct_orders
def mart_revenue_summary(spark, data_dir): return _wh(spark, data_dir).mart_revenue_summary
def top_category(spark, data_dir): return _wh(spark, data_dir).top_category
def mart_executive_summary(spark, data_dir): return _wh(spark, data_dir).mart_executive_summary
def rpt_cco_dashboard(spark, data_dir): return _wh(spark, data_dir).rpt_cco_dashboard
def rpt_cpo_dashboard(spark, data_dir): return _wh(spark, data_dir).rpt_cpo_dashboard


# Enrichment --------------------------------------------------------------------

def extract_reply_fields(spark, data_dir): return _wh(spark, data_dir).reply_fields
def customer_ai_raw(spark, data_dir): return _wh(spark, data_dir).customer_ai_raw
def customer_concierge(spark, data_dir): return _wh(spark, data_dir).customer_concierge
def product_upsell(spark, data_dir):
    """Advice per product, made and written for one of four shards of the products after the other."""
    wh = _wh(spark, data_dir)
    return enrich.in_shards(stored(wh.dim_products, "products"), "product_id", lambda part: enrich.product_upsell(part, wh.model_replies, wh.now),
                            new_run_dir(spark, "product-upsell"))
def ai_enriched_profiles(spark, data_dir):
    """Names and money keep their policy tags in the columns' metadata."""
    wh = _wh(spark, data_dir)
    return governance.apply_column_policy(wh.ai_enriched_profiles, "ai_enriched_profiles", wh.column_registry, {governance.PARENT_TAG})
def mart_executive_summary_enriched(spark, data_dir): return _wh(spark, data_dir).mart_executive_summary_enriched
def enrichment_health(spark, data_dir): return _wh(spark, data_dir).enrichment_health
def customer_prompts(spark, data_dir): return _wh(spark, data_dir).customer_prompts
def product_prompts(spark, data_dir): return _wh(spark, data_dir).product_prompts
def enrichment_retry_targets(spark, data_dir): return _wh(spark, data_dir).enrichment_retry_targets


def prompt_shards(spark, data_dir):
    return enrich.prompt_shards(_wh(spark, data_dir).product_prompts)


# Customer dashboard ----------------------------------------------------------

def revenue_scorecard(spark, data_dir): return dashboards.revenue_scorecard(_wh(spark, data_dir).rpt_cco_dashboard)
def period_comparison(spark, data_dir): return dashboards.period_comparison(_wh(spark, data_dir).rpt_cco_dashboard)
def monthly_revenue_trend(spark, data_dir):
    return dashboards.monthly_revenue_trend(_wh(spark, data_dir).rpt_cco_dashboard)
def revenue_by_country(spark, data_dir): return dashboards.revenue_by_country(_wh(spark, data_dir).rpt_cco_dashboard)
def segment_by_customer_type(spark, data_dir):
    return dashboards.segment_by_customer_type(_wh(spark, data_dir).rpt_cco_dashboard)
def churn_distribution(spark, data_dir): return dashboards.churn_distribution(_wh(spark, data_dir).rpt_cco_dashboard)
def value_band_distribution(spark, data_dir):
    return dashboards.value_band_distribution(_wh(spark, data_dir).rpt_cco_dashboard)
def sliced_revenue_summary(spark, data_dir):
    return dashboards.sliced_revenue_summary(_wh(spark, data_dir).rpt_cco_dashboard)


# Retention dashboard ---------------------------------------------------------

def retention_scorecard(spark, data_dir):
    return dashboards.retention_scorecard(_wh(spark, data_dir).mart_executive_summary_enriched)
def segment_churn_matrix(spark, data_dir):
    return dashboards.segment_churn_matrix(_wh(spark, data_dir).mart_executive_summary_enriched)
def retention_strategy_mix(spark, data_dir):
    return dashboards.retention_strategy_mix(_wh(spark, data_dir).customer_concierge)
def at_risk_customers(spark, data_dir):
    return dashboards.at_risk_customers(_wh(spark, data_dir).mart_executive_summary_enriched)


# Product dashboard -----------------------------------------------------------

def product_scorecard(spark, data_dir): return dashboards.product_scorecard(_wh(spark, data_dir).rpt_cpo_dashboard)
def category_performance(spark, data_dir):
    return dashboards.category_performance(_wh(spark, data_dir).rpt_cpo_dashboard)
def category_trend(spark, data_dir): return dashboards.category_trend(_wh(spark, data_dir).rpt_cpo_dashboard)
def top_products(spark, data_dir): return dashboards.top_products(_wh(spark, data_dir).rpt_cpo_dashboard)
def top_brands(spark, data_dir): return dashboards.top_brands(_wh(spark, data_dir).rpt_cpo_dashboard)
def top_sub_categories(spark, data_dir): return dashboards.top_sub_categories(_wh(spark, data_dir).rpt_cpo_dashboard)
def upsell_scorecard(spark, data_dir): return dashboards.upsell_scorecard(_wh(spark, data_dir).rpt_cpo_dashboard)
def upsell_type_mix(spark, data_dir): return dashboards.upsell_type_mix(_wh(spark, data_dir).rpt_cpo_dashboard)
def upsell_leaderboard(spark, data_dir): return dashboards.upsell_leaderboard(_wh(spark, data_dir).rpt_cpo_dashboard)


# Analyses --------------------------------------------------------------------

def revenue_concentration(spark, data_dir):
    return analyses.revenue_concentration(_wh(spark, data_dir).rpt_cco_dashboard)
def approx_revenue_concentration(spark, data_dir):
    return analyses.approx_revenue_concentration(_wh(spark, data_dir).rpt_cco_dashboard)
def approx_monthly_customers(spark, data_dir):
    return analyses.approx_monthly_customers(_wh(spark, data_dir).rpt_cco_dashboard)
def segment_trend(spark, data_dir): return analyses.segment_trend(_wh(spark, data_dir).rpt_cco_dashboard)
def revenue_at_risk(spark, data_dir): return analyses.revenue_at_risk(_wh(spark, data_dir).rpt_cco_dashboard)
def country_growth(spark, data_dir): return analyses.country_growth(_wh(spark, data_dir).mart_revenue_summary)
def repeat_purchase_profile(spark, data_dir):
    return analyses.repeat_purchase_profile(_wh(spark, data_dir).rpt_cco_dashboard)
def acquisition_trend(spark, data_dir): return analyses.acquisition_trend(_wh(spark, data_dir).rpt_cco_dashboard)
def cohort_retention(spark, data_dir): return analyses.cohort_retention(_wh(spark, data_dir).fct_orders)
def unit_economics(spark, data_dir): return analyses.unit_economics(_wh(spark, data_dir).rpt_cpo_dashboard)
def cross_sell_depth(spark, data_dir): return analyses.cross_sell_depth(_wh(spark, data_dir).rpt_cpo_dashboard)
def hidden_gems(spark, data_dir): return analyses.hidden_gems(_wh(spark, data_dir).rpt_cpo_dashboard)
def category_growth(spark, data_dir): return analyses.category_growth(_wh(spark, data_dir).rpt_cpo_dashboard)


def revenue_vs_target(spark, data_dir):
    wh = _wh(spark, data_dir)
    return analyses.revenue_vs_target(wh.mart_revenue_summary, wh.revenue_targets)


def revenue_vs_target_by_region(spark, data_dir):
    wh = _wh(spark, data_dir)
    return analyses.revenue_vs_target_by_region(wh.mart_revenue_summary, wh.revenue_targets, wh.table("sales_regions"))


def net_revenue(spark, data_dir):
    wh = _wh(spark, data_dir)
    return analyses.net_revenue(wh.stg_orders, wh.stg_order_items, wh.stg_products)


def order_pages(spark, data_dir): return paging.order_pages(rpt_cco_dashboard(spark, data_dir))


def category_buyer_mix(spark, data_dir):
    wh = _wh(spark, data_dir)
    return analyses.category_buyer_mix(wh.rpt_cpo_dashboard, wh.fct_orders)


# Customers and purchases -------------------------------------------------------

def customer_history(spark, data_dir):
    wh = _wh(spark, data_dir)
    return people.contact_history(wh.stg_customers, wh.deltas("customers"))


def customer_identity_groups(spark, data_dir): return people.identity_groups(_wh(spark, data_dir).stg_customers)


def bought_together(spark, data_dir):
    wh = _wh(spark, data_dir)
    return purchases.bought_together(wh.stg_orders, wh.stg_order_items, wh.stg_products)


def repurchase_scores(spark, data_dir):
    """Scores of the last 90 days beside what happened; those for the 90 days after the data are written to the work folder."""
    past, coming = purchases.scored_repurchases(_wh(spark, data_dir).stg_orders)
    coming.write.parquet(new_run_dir(spark, "coming-repurchases"))
    return past


def active_customers(spark, data_dir):
    """Active customers over the trailing week, month and year, from daily summaries that are stored first."""
    return activity.active_customers(stored(activity.daily_customers(_wh(spark, data_dir).stg_orders), "daily-customers"))


def revenue_restatements(spark, data_dir):
    wh = _wh(spark, data_dir)
    return restatements.revenue_restatements(wh.stg_orders, wh.deltas("orders"), wh.now)


# Quality and governance --------------------------------------------------------

def raw_key_duplicates(spark, data_dir):
    wh = _wh(spark, data_dir)
    return quality.raw_key_duplicates({e: wh.raw(e) for e in RAW_TABLES})


def rejected_values(spark, data_dir):
    """Values of all feeds that cleaning drops or blanks; rows without a key are written whole to a quarantine table."""
    wh = _wh(spark, data_dir)
    feeds = [(t, e, t in DELTA_TABLES.values(), wh.table(t)) for tables in (RAW_TABLES, DELTA_TABLES) for e, t in tables.items()]
    reduce(DataFrame.union, [rejects.quarantine(feed, t, e) for t, e, _, feed in feeds]).write.parquet(new_run_dir(spark, "quarantine"))
    return reduce(DataFrame.union, [rejects.rejected_values(feed, t, e, late) for t, e, late, feed in feeds])


def null_violations(spark, data_dir):
    wh = _wh(spark, data_dir)
    return quality.null_violations({"stg_customers": wh.stg_customers, "stg_orders": wh.stg_orders,
                                    "stg_order_items": wh.stg_order_items, "stg_products": wh.stg_products})


def assertion_results(spark, data_dir):
    wh = _wh(spark, data_dir)
    return quality.assertion_results(wh.dim_customers, wh.fct_orders, wh.dim_products, wh.mart_revenue_summary,
                                     wh.now)


def quality_scan(spark, data_dir):
    wh = _wh(spark, data_dir)
    return quality.quality_scan(wh.fct_orders, wh.dim_customers, wh.dim_products)


def orphan_keys(spark, data_dir):
    wh = _wh(spark, data_dir)
    return quality.orphan_keys(wh.fct_orders, wh.dim_customers, wh.stg_order_items, wh.dim_products,
                               wh.customer_prompts, wh.customer_concierge)


def validate_contract(spark, data_dir):
    from shoplake.plans import silver

    wh = _wh(spark, data_dir)
    kept = {
        "stg_customers": silver.stg_customers(wh.raw("customers"), wh.now, keep_raw=True),
        "stg_orders": silver.stg_orders(wh.raw("orders"), wh.now, keep_raw=True),
        "stg_order_items": silver.stg_order_items(wh.raw("order_items"), wh.now, keep_raw=True),
        "stg_products": silver.stg_products(wh.raw("products"), wh.now, keep_raw=True),
    }
    # The registry is fixed-size metadata: its rows shape the checks.
    registry = [(r["table_name"], r["column_name"], r["data_type"], r["is_nullable"])
                for r in wh.column_registry.select("table_name", "column_name", "data_type", "is_nullable")
                .distinct().collect()]
    return quality.validate_contract(kept, registry)


def column_policy_extract(spark, data_dir, granted=frozenset({"FINANCIAL"})):
    wh = _wh(spark, data_dir)
    return governance.apply_column_policy(wh.dim_customers, "dim_customers", wh.column_registry, set(granted))


def tag_coverage(spark, data_dir): return governance.tag_coverage(_wh(spark, data_dir).column_registry)


def schema_drift_log(spark, data_dir):
    """Differences between delivered and registered columns, also appended to the schema change log of the work folder."""
    wh = _wh(spark, data_dir)
    drift = stored(governance.schema_drift(spark, {e: wh.deltas(e) for e in DELTA_TABLES}, wh.column_registry, wh.now), "schema-drift")
    append_log(drift, f"{work_dir(spark)}/schema_change_log", "detected_at")
    return drift


# Operations ----------------------------------------------------------------------

def job_history(spark, data_dir): return operations.job_history(_wh(spark, data_dir).warehouse_jobs)
def freshness_sla(spark, data_dir):
    return operations.freshness_sla(operations.job_history(_wh(spark, data_dir).warehouse_jobs))
def missed_refresh_windows(spark, data_dir):
    return operations.missed_refresh_windows(_wh(spark, data_dir).warehouse_jobs)
def platform_usage(spark, data_dir): return operations.platform_usage(_wh(spark, data_dir).warehouse_jobs)
def quality_scorecard(spark, data_dir): return operations.quality_scorecard(assertion_results(spark, data_dir))


# Merges ----------------------------------------------------------------------------

def _merge_all(spark, data_dir, entities=("customers", "orders", "order_items", "products")):
    """Run the audited merges of the chosen entities into a fresh state folder."""
    wh = _wh(spark, data_dir)
    state = merge.MergeState(new_run_dir(spark, "merge"))
    bases = {"customers": wh.dim_customers, "orders": wh.fct_orders, "order_items": wh.stg_order_items,
             "products": wh.dim_products}
    results = {}
    for e in entities:
        deltas = wh.deltas(e)
        if e == "customers":
            _, extra = merge.widen_table(bases[e], deltas, merge.FEED_COLUMNS[e] + ["source_file", "landed_at"])
            spec = merge.customers_merge(wh.now, extra)
            results[e] = merge.merge_deltas(spark, spec, bases[e], deltas, state, wh.now, widen_from=deltas)
        else:
            spec = {"orders": merge.orders_merge, "order_items": merge.order_items_merge,
                    "products": merge.products_merge}[e](wh.now)
            results[e] = merge.merge_deltas(spark, spec, bases[e], deltas, state, wh.now)
    return state, results


def merge_customer_deltas(spark, data_dir): return _merge_all(spark, data_dir, ("customers",))[1]["customers"]
def merge_order_deltas(spark, data_dir): return _merge_all(spark, data_dir, ("orders",))[1]["orders"]
def merge_order_item_deltas(spark, data_dir): return _merge_all(spark, data_dir, ("order_items",))[1]["order_items"]
def merge_product_deltas(spark, data_dir): return _merge_all(spark, data_dir, ("products",))[1]["products"]


def batch_audit_log(spark, data_dir):
    state, _ = _merge_all(spark, data_dir)
    return merge.batch_audit_log(spark, state)


def rpt_cto_dashboard(spark, data_dir):
    wh = _wh(spark, data_dir)
    state, _ = _merge_all(spark, data_dir)
    history = operations.job_history(wh.warehouse_jobs)
    checks = quality.assertion_results(wh.dim_customers, wh.fct_orders, wh.dim_products, wh.mart_revenue_summary,
                                       wh.now)
    return operations.rpt_cto_dashboard(history, merge.final_audit(spark, state), checks)


def pipeline_runs(spark, data_dir, state_dir=None):
    """The operations report without its checks: job history and the audit log that merges left in ``state_dir``, if any."""
    history, audit = operations.job_history(_wh(spark, data_dir).warehouse_jobs), spark.createDataFrame([], merge.AUDIT_SCHEMA)
    if state_dir:
        audit = merge.final_audit(spark, merge.MergeState(state_dir))
    return operations.rpt_cto_dashboard(history, audit)


def ops_health_scorecard(spark, data_dir): return operations.ops_health_scorecard(pipeline_runs(spark, data_dir))
def runs_by_status(spark, data_dir): return operations.runs_by_status(pipeline_runs(spark, data_dir))
def rows_by_entity(spark, data_dir): return operations.rows_by_entity(pipeline_runs(spark, data_dir))
def duration_trend(spark, data_dir): return operations.duration_trend(pipeline_runs(spark, data_dir))
def recent_runs(spark, data_dir): return operations.recent_runs(pipeline_runs(spark, data_dir))


def refreshed_revenue_summary(spark, data_dir):
    """Replay late order files into silver orders (written first), then rebuild the revenue mart."""
    wh = _wh(spark, data_dir)
    state = merge.MergeState(new_run_dir(spark, "replay"))
    replayed = merge.merge_deltas(spark, merge.silver_orders_merge(wh.now), wh.stg_orders, wh.deltas("orders"),
                                  state, wh.now)
    from shoplake.plans import gold

    return gold.mart_revenue_summary(replayed, wh.now)



# Streams ---------------------------------------------------------------------------

def failure_alerts(spark, data_dir):
    """Run the failure-alert stream over the job log to completion and return its windows."""
    from shoplake.sources.tables import table_path
    from shoplake.streaming import alerts

    root = new_run_dir(spark, "failure-alerts")
    path = table_path(data_dir, "warehouse_jobs")
    schema = spark.read.parquet(path).schema
    # A file stream takes plain paths for folders; a pattern finds the table as one file or as a folder of files.
    folder, name = path.rsplit("/", 1)
    for _ in range(2):
        alerts.failure_alert_stream(spark, f"{folder}/{{{name}}}", "*", schema, f"{root}/result",
                                    f"{root}/checkpoint").awaitTermination()
    return alerts.failure_alerts(spark, f"{root}/result")


# Whole-warehouse jobs --------------------------------------------------------------

def full_refresh(spark, data_dir):
    """Rebuild and write every table, replay late files into silver, rederive gold; list what was written."""
    from shoplake.plans.refresh import refresh

    return refresh(spark, data_dir, new_run_dir(spark, "refresh"))


def checked_refresh(spark, data_dir):
    """Rebuild silver and gold tables with all late files, and count the violations of their key checks."""
    return checked.key_checks(checked.refresh_tables(_wh(spark, data_dir), new_run_dir(spark, "checked-refresh"), "first"))


def refresh_consistency(spark, data_dir):
    """The gold tables of a refresh against those of the batch merges; neither skips what the other has logged."""
    refreshed = checked.refresh_tables(_wh(spark, data_dir), new_run_dir(spark, "consistency"), "first")
    _, merged = _merge_all(spark, data_dir, ("customers", "orders", "products"))
    return checked.compare_tables(refreshed, {"dim_customers": merged["customers"], "fct_orders": merged["orders"], "dim_products": merged["products"]})


def starter_queries(spark, data_dir):
    """The glossary's seven starter lookups in one long table: lookup, position, subject, detail, measure."""
    from pyspark.sql import functions as F

    from shoplake.operators.measures import ranked_top

    wh = _wh(spark, data_dir)
    state, _ = _merge_all(spark, data_dir)

    def shape(name, df, subject, detail, measure, order, k):
        top = ranked_top(df, order, k) if k else df.withColumn("rank", F.lit(None).cast("int"))
        return top.select(F.lit(name).alias("lookup"), F.col("rank").alias("position"),
                          F.col(subject).cast("string").alias("subject"),
                          F.col(detail).cast("string").alias("detail"),
                          F.col(measure).cast("double").alias("measure"))

    dim = wh.dim_customers
    newest = wh.fct_orders.select(F.max("order_date")).scalar()
    parts = [
        shape("at_risk_customers", dim.where(F.col("churn_risk") == "At Risk"), "customer_id", "customer_segment",
              "total_lifetime_value", [F.col("total_lifetime_value").desc(), F.col("customer_id")], 100),
        shape("recent_orders", wh.fct_orders.where(F.col("order_date") >= F.date_sub(newest, 30)), "order_id",
              "status", "total_amount", [F.col("order_date").desc(), F.col("order_id")], None),
        shape("latest_revenue", wh.mart_revenue_summary, "country", "summary_date", "gross_revenue",
              [F.col("summary_date").desc(), F.col("country").asc_nulls_last()], 12),
        shape("active_products_by_margin", wh.dim_products.where(F.col("is_active")), "product_id", "product_name",
              "margin_pct", [F.col("margin_pct").desc_nulls_last(), F.col("product_id")], 20),
        shape("churn_counts", dim.groupBy("churn_risk").agg(F.count(F.lit(1)).alias("customers")), "churn_risk",
              "churn_risk", "customers", None, None),
        shape("latest_batches", merge.batch_audit_log(spark, state), "source_file", "entity", "rows_merged",
              [F.col("completed_at").desc_nulls_last(), F.col("source_file")], 10),
        shape("at_risk_insights", wh.ai_enriched_profiles.where((F.col("churn_risk") == "At Risk")
                                                                & F.col("persona_and_strategy").isNotNull()),
              "customer_id", "persona_and_strategy", "total_lifetime_value",
              [F.col("total_lifetime_value").desc(), F.col("customer_id")], 5),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
