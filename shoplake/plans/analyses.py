"""Report analyses: concentration, trends, cohorts, targets and product economics.

These answer the questions the business reports ask of the order and line
reports. Each reduces the detail rows with grouped aggregates first; any
window runs over the small aggregated result (months, countries,
categories), never over detail rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplake.functions.clean import MONEY, trim_all
from shoplake.operators.hot_keys import join_hot_keys
from shoplake.operators.measures import ranked_top, ratio, within_trailing_months
from shoplake.operators.ranking import value_at_rank
from shoplake.plans.dashboards import AT_RISK_LABELS, DEFAULT_END, DEFAULT_START, in_range, share_of_total

TARGET_MONEY = "decimal(38,2)"


def customer_spend(cco: DataFrame) -> DataFrame:
    return cco.groupBy("customer_id").agg(F.sum("order_revenue").alias("spend"))


def revenue_concentration(cco: DataFrame, top: float = 0.10, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Revenue share of the top tenth of customers by spend, ties at the cut-off included.

    The cut-off is the exact spend at position ceil(top x n), found with a
    distributed sort rather than a window over all customers.
    """
    spend = customer_spend(in_range(cco, start, end))
    n = spend.select(F.count(F.lit(1))).scalar()
    m = F.ceil(F.lit(top) * n)
    cutoff = value_at_rank(spend, "spend", [F.col("spend").desc_nulls_last()], m)
    flagged = spend.select("spend", (F.col("spend") >= cutoff).alias("_top"))
    agg = flagged.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if("_top").alias("top_customers"),
        F.sum(F.when(F.col("_top"), F.col("spend"))).alias("top_revenue"),
        F.sum("spend").alias("total_revenue"),
    )
    return agg.select(
        F.col("customers").cast("bigint").alias("customers"),
        F.col("top_customers").cast("bigint").alias("top_customers"),
        F.coalesce(F.col("top_revenue"), F.lit(0)).cast(MONEY).alias("top_revenue"),
        F.col("total_revenue").cast(MONEY).alias("total_revenue"),
        ratio(F.col("top_revenue"), F.col("total_revenue")).alias("top_share"),
    )


def approx_revenue_concentration(cco: DataFrame, top: float = 0.10, accuracy: int = 10000,
                                 start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """As ``revenue_concentration`` with an approximate cut-off from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per task, so the cut-off
    costs one aggregation pass; the rank error is about n / accuracy.
    """
    everyone = customer_spend(in_range(cco, start, end))
    # Customers without a spend count for the position and rank last.
    ranked = F.coalesce("spend", F.lit("-1e28").cast(everyone.schema["spend"].dataType))
    cutoff = everyone.select(F.percentile_approx(ranked, 1.0 - top, accuracy)).scalar()
    agg = everyone.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("spend") >= cutoff).alias("top_customers"),
        F.sum(F.when(F.col("spend") >= cutoff, F.col("spend"))).alias("top_revenue"),
        F.sum("spend").alias("total_revenue"),
    )
    return agg.select(
        F.col("customers").cast("bigint").alias("customers"),
        F.col("top_customers").cast("double").alias("top_customers"),
        F.col("total_revenue").cast(MONEY).alias("total_revenue"),
        ratio(F.col("top_revenue"), F.col("total_revenue")).alias("top_share"),
    )


def approx_monthly_customers(cco: DataFrame, rsd: float = 0.01, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Exact monthly revenue and orders with a HyperLogLog++ estimate of distinct customers."""
    return in_range(cco, start, end).groupBy("year_month").agg(
        F.sum("order_revenue").cast(MONEY).alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"),
    )


def segment_trend(cco: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Customers, revenue and revenue share per month and current value segment."""
    agg = in_range(cco, start, end).groupBy("year_month", "customer_segment").agg(
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
        F.sum("order_revenue").cast(MONEY).alias("revenue"),
    )
    month_total = F.sum("revenue").over(Window.partitionBy("year_month"))
    return agg.select("year_month", "customer_segment", "customers", "revenue",
                      ratio(F.col("revenue"), month_total).alias("revenue_share"))


def revenue_at_risk(cco: DataFrame, months: int = 12) -> DataFrame:
    """Trailing revenue, customers and average order of cooling and at-risk customers by segment."""
    anchor = cco.select(F.max("order_date")).scalar()
    rows = cco.where(within_trailing_months(F.col("order_date"), anchor, months)
                     & F.col("churn_risk").isin(AT_RISK_LABELS))
    return rows.groupBy("customer_segment", "churn_risk").agg(
        F.sum("order_revenue").cast(MONEY).alias("revenue"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.avg("order_revenue").cast("double").alias("avg_order_value"),
    )


def country_growth(mart: DataFrame) -> DataFrame:
    """Month-on-month revenue change per country; NULL after a gap or a zero month."""
    cur = mart.select("summary_date", "country", F.col("gross_revenue").alias("revenue"))
    prev = mart.select(F.add_months("summary_date", 1).alias("_next"), F.col("country").alias("_c"),
                       F.col("gross_revenue").alias("prev_revenue"))
    joined = cur.join(prev, (F.col("summary_date") == F.col("_next")) & F.col("country").eqNullSafe(F.col("_c")),
                      "left")
    growth = F.when(F.col("prev_revenue") != 0,
                    F.try_divide((F.col("revenue") - F.col("prev_revenue")).cast("double"),
                                 F.col("prev_revenue").cast("double")))
    return joined.select("summary_date", "country", "revenue", "prev_revenue", growth.alias("growth"))


def repeat_purchase_profile(cco: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Customers, orders and orders per customer by new or returning order type."""
    agg = in_range(cco, start, end).groupBy("customer_type").agg(
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
    )
    return agg.select("customer_type", "customers", "orders",
                      ratio(F.col("orders"), F.col("customers")).alias("orders_per_customer"))


def acquisition_trend(cco: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """New customers per month and their change from the running peak."""
    agg = in_range(cco, start, end).groupBy("year_month").agg(
        F.count_distinct(F.when(F.col("customer_type") == "New", F.col("customer_id"))).cast("bigint")
        .alias("new_customers")
    )
    peak = F.max("new_customers").over(Window.orderBy("year_month").rowsBetween(Window.unboundedPreceding, 0))
    withpeak = agg.select("year_month", "new_customers", peak.alias("running_peak"))
    change = F.col("new_customers") - F.col("running_peak")
    return withpeak.select("year_month", "new_customers", "running_peak", change.alias("change_from_peak"),
                           ratio(change, F.col("running_peak")).alias("pct_from_peak"))


def cohort_retention(fct: DataFrame, months: int = 12) -> DataFrame:
    """Share of each first-purchase-month cohort ordering 0 to ``months`` months later."""
    dated = fct.where(F.col("order_date").isNotNull())
    active = dated.select("customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    last_month = F.trunc(fct.select(F.max("order_date")).scalar(), "month")
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.select("cohort_month", "cohort_size",
                        F.explode(F.sequence(F.lit(0), F.lit(months))).alias("months_since"))
    grid = grid.where(F.add_months("cohort_month", F.col("months_since")) <= last_month)
    counts = (
        active.join(cohorts, "customer_id")
        .select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
        .where(F.col("months_since") <= months)
        .groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    )
    out = grid.join(counts, ["cohort_month", "months_since"], "left")
    act = F.coalesce(F.col("active_customers"), F.lit(0)).cast("bigint")
    return out.select("cohort_month", F.col("months_since").cast("int").alias("months_since"),
                      F.col("cohort_size").cast("bigint").alias("cohort_size"), act.alias("active_customers"),
                      ratio(act, F.col("cohort_size")).alias("retention_rate"))


def revenue_vs_target(mart: DataFrame, targets: DataFrame) -> DataFrame:
    """Monthly revenue per country against planned targets, with year-to-date totals."""
    norm = F.lower(trim_all(F.col("country")))
    plan = targets.groupBy(F.col("target_month"), norm.alias("_country")).agg(
        F.sum("target_revenue").alias("target"))
    rows = mart.where(F.col("country").isNotNull()).select(
        "summary_date", "country", F.col("gross_revenue").alias("revenue"), norm.alias("_country"))
    joined = rows.join(plan, (F.col("summary_date") == F.col("target_month"))
                       & (rows["_country"] == plan["_country"]), "left")
    ytd = Window.partitionBy("country", F.year("summary_date")).orderBy("summary_date").rowsBetween(
        Window.unboundedPreceding, 0)
    return joined.select(
        "summary_date", "country", "revenue",
        F.col("target").cast(TARGET_MONEY).alias("target"),
        F.when(F.col("target") != 0, ratio(F.col("revenue"), F.col("target"))).alias("attainment"),
        F.sum("revenue").over(ytd).cast(MONEY).alias("ytd_revenue"),
        F.sum("target").over(ytd).cast(TARGET_MONEY).alias("ytd_target"),
    )


def revenue_vs_target_by_region(mart: DataFrame, targets: DataFrame, regions: DataFrame) -> DataFrame:
    """Monthly revenue per sales region against the targets of its countries, with year-to-date totals.

    Countries without a region form a group of their own. A month with a
    target but no revenue has a row too, up to the latest month with orders.
    """
    norm = F.lower(trim_all(F.col("country"))).alias("place")
    region_of = regions.groupBy(norm).agg(F.min("region").alias("region"))
    earned = mart.where(F.col("country").isNotNull()).select("summary_date", norm, F.col("gross_revenue").alias("revenue"), F.lit(None).cast(TARGET_MONEY).alias("target"))
    planned = (targets.where(F.col("target_month") <= mart.select(F.max("summary_date")).scalar())
               .select("target_month", norm, F.lit(None).cast(MONEY).alias("revenue"), "target_revenue"))
    rows = (earned.union(planned).join(region_of, "place", "left").groupBy("summary_date", "region")
            .agg(F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("target").cast(TARGET_MONEY).alias("target")))
    ytd = Window.partitionBy("region", F.year("summary_date")).orderBy("summary_date").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(
        "summary_date", "region", "revenue", "target",
        F.when(F.col("target") != 0, ratio(F.col("revenue"), F.col("target"))).alias("attainment"),
        F.sum("revenue").over(ytd).cast(MONEY).alias("ytd_revenue"), F.sum("target").over(ytd).cast(TARGET_MONEY).alias("ytd_target"))


def net_revenue(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per month and category, less that of cancelled orders and of returned goods.

    A line of a cancelled order counts as cancelled only, even if it was returned.
    """
    dated = orders.where(F.col("order_date").isNotNull()).select("order_id", F.trunc("order_date", "month").alias("month"), "status")
    lines = join_hot_keys(items.join(dated, "order_id"), products.select("product_id", "category"), ["product_id"], "left")
    cancelled = F.coalesce(F.col("status") == "cancelled", F.lit(False))
    returned = ~cancelled & (F.coalesce(F.col("status") == "returned", F.lit(False)) | F.coalesce("is_returned", F.lit(False)))
    amount = lambda kind: F.coalesce(F.sum(F.when(kind, F.col("subtotal"))), F.lit(0)).cast(MONEY)
    sums = lines.groupBy("month", "category").agg(
        amount(F.lit(True)).alias("gross_revenue"), amount(cancelled).alias("cancelled_revenue"), amount(returned).alias("returned_revenue"),
        F.try_divide(F.count_if(returned), F.count_if(~cancelled)).cast("double").alias("return_rate"))
    net = F.col("gross_revenue") - F.col("cancelled_revenue") - F.col("returned_revenue")
    return sums.select("month", "category", "gross_revenue", "cancelled_revenue", "returned_revenue", net.cast(MONEY).alias("net_revenue"), "return_rate")


def unit_economics(cpo: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Revenue, units and buyers per brand, category and sub-category, with per-buyer and per-unit revenue.

    One scan feeds all three breakdowns: each line is tagged once per
    dimension and a single aggregate groups by (dimension, value).
    """
    dims = ["brand", "category", "sub_category"]
    tagged = in_range(cpo, start, end).select(
        "customer_id", "item_revenue", "units_sold",
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims]))
        .alias("_d"),
    ).select("_d.dimension", "_d.value", "customer_id", "item_revenue", "units_sold")
    agg = tagged.groupBy("dimension", "value").agg(
        F.sum("item_revenue").cast(MONEY).alias("revenue"),
        F.sum("units_sold").cast("bigint").alias("units"),
        F.count_distinct("customer_id").cast("bigint").alias("buyers"),
    )
    return agg.select("dimension", "value", "revenue", "units", "buyers",
                      ratio(F.col("revenue"), F.col("buyers")).alias("revenue_per_buyer"),
                      ratio(F.col("revenue"), F.col("units")).alias("revenue_per_unit"))


def cross_sell_depth(cpo: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Mean distinct categories per customer, and the count and share who bought from only one."""
    per_customer = in_range(cpo, start, end).groupBy("customer_id").agg(
        F.count_distinct("category").alias("categories"))
    agg = per_customer.agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("categories").alias("avg_categories"),
        F.count_if(F.col("categories") == 1).alias("single"),
    )
    return agg.select(
        F.col("customers").cast("bigint").alias("customers"),
        F.col("avg_categories").cast("double").alias("avg_categories"),
        F.col("single").cast("bigint").alias("single_category_customers"),
        ratio(F.col("single"), F.col("customers")).alias("single_category_share"),
    )


def hidden_gems(cpo: DataFrame, max_units: int = 1000, k: int = 20, start=DEFAULT_START,
                end=DEFAULT_END) -> DataFrame:
    """High-margin products selling fewer than ``max_units`` units."""
    agg = in_range(cpo, start, end).groupBy("product_id").agg(
        F.max("product_name").alias("product_name"),
        F.max("category").alias("category"),
        F.max("margin_pct").alias("margin_pct"),
        F.sum("units_sold").cast("bigint").alias("units"),
        F.sum("item_revenue").cast(MONEY).alias("revenue"),
    ).where(F.col("units") < max_units)
    order = [F.col("margin_pct").desc_nulls_last(), F.col("product_id").asc()]
    return ranked_top(agg, order, k).select("rank", "product_id", "product_name", "category", "margin_pct",
                                            "units", "revenue")


def category_growth(cpo: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Categories ranked by revenue growth from the month before the latest month to the latest."""
    rows = in_range(cpo, start, end)
    latest = rows.select(F.max("year_month")).scalar()
    previous = F.date_format(F.add_months(F.to_date(F.concat(latest, F.lit("-01"))), -1), "yyyy-MM")
    in_latest = F.col("year_month") == latest
    in_prev = F.col("year_month") == previous
    agg = rows.where(in_latest | in_prev).groupBy("category").agg(
        F.count_if(in_latest).alias("_n_latest"),
        F.count_if(in_prev).alias("_n_prev"),
        F.sum(F.when(in_latest, F.col("item_revenue"))).alias("latest_revenue"),
        F.sum(F.when(in_prev, F.col("item_revenue"))).alias("prev_revenue"),
    ).where(F.col("_n_latest") > 0)
    growth = F.when(F.col("prev_revenue") != 0, F.try_divide(
        (F.col("latest_revenue") - F.col("prev_revenue")).cast("double"), F.col("prev_revenue").cast("double")))
    scored = agg.select("category", latest.alias("latest_month"),
                        F.col("latest_revenue").cast(MONEY).alias("latest_revenue"),
                        F.col("prev_revenue").cast(MONEY).alias("prev_revenue"), growth.alias("growth"))
    rank = F.rank().over(Window.orderBy(F.col("growth").desc_nulls_last()))
    return scored.select("*", F.when(F.col("growth").isNotNull(), rank).cast("int").alias("growth_rank"))


def category_buyer_mix(cpo: DataFrame, fct: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """New against repeat buyers per category; new means the purchase was on the customer's first order date."""
    first = fct.groupBy("customer_id").agg(F.min("order_date").alias("_first"))
    rows = in_range(cpo, start, end).select("category", "customer_id", "order_date").join(first, "customer_id", "left")
    agg = rows.groupBy("category").agg(
        F.count_distinct("customer_id").alias("buyers"),
        F.count_distinct(F.when(F.col("order_date") == F.col("_first"), F.col("customer_id"))).alias("new_buyers"),
    )
    return agg.select(
        "category", F.col("buyers").cast("bigint").alias("buyers"),
        F.col("new_buyers").cast("bigint").alias("new_buyers"),
        (F.col("buyers") - F.col("new_buyers")).cast("bigint").alias("repeat_buyers"),
        ratio(F.col("new_buyers"), F.col("buyers")).alias("new_share"),
    )
