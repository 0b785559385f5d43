"""Data behind the dashboard tiles.

Customer tiles read the order-grain report, product tiles the order-line
report, retention tiles the enriched executive mart. Each tile is one
aggregate over a filtered scan; shares of a total are computed over the
small aggregated result, never over the detail rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplake.functions.classify import (
    RETENTION_CLASSES,
    RETENTION_DEFAULT,
    UPSELL_CLASSES,
    UPSELL_DEFAULT,
    keyword_class,
)
from shoplake.functions.clean import MONEY
from shoplake.operators.measures import between_dates, ranked_top, ratio

# Default reporting range of the dashboards.
DEFAULT_START = "2024-01-01"
DEFAULT_END = "2024-12-31"
# Churn labels in their display order; other labels sort after them.
CHURN_ORDER = ["Active", "Cooling", "At Risk", "Churned"]
AT_RISK_LABELS = ["Cooling", "At Risk"]


def in_range(df: DataFrame, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END,
             date_col: str = "order_date") -> DataFrame:
    return df.where(between_dates(F.col(date_col), start, end))


def share_of_total(measure: str) -> Column:
    """``measure`` over its sum across all rows of a small, aggregated result; NULL when that is 0."""
    return ratio(F.col(measure), F.sum(measure).over(Window.partitionBy()))


def _money(c: Column) -> Column:
    return c.cast(MONEY)


# Customer dashboard ---------------------------------------------------------

def revenue_scorecard(cco: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Revenue, customers, orders, average order, new and returning orders, repeat rate."""
    agg = in_range(cco, start, end).agg(
        F.sum("order_revenue").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("orders"),
        F.avg("order_revenue").alias("_avg"),
        F.count_if(F.col("customer_type") == "New").alias("new_orders"),
        F.count_if(F.col("customer_type") == "Returning").alias("returning_orders"),
    )
    return agg.select(
        _money(F.col("revenue")).alias("revenue"),
        F.col("customers").cast("bigint").alias("customers"),
        F.col("orders").cast("bigint").alias("orders"),
        F.col("_avg").cast("double").alias("avg_order_value"),
        F.col("new_orders").cast("bigint").alias("new_orders"),
        F.col("returning_orders").cast("bigint").alias("returning_orders"),
        ratio(F.col("returning_orders"), F.col("orders")).alias("repeat_rate"),
        ratio(F.col("revenue"), F.col("customers")).alias("revenue_per_customer"),
    )


def period_comparison(cco: DataFrame, start: str = "2024-07-01", end: str = "2024-12-31") -> DataFrame:
    """Revenue, orders and customers of a period against the preceding period of equal length."""
    s, e = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    length = (e - s).days + 1
    ps, pe = s - dt.timedelta(days=length), s - dt.timedelta(days=1)
    d = F.col("order_date")
    cur = d.between(F.lit(s), F.lit(e))
    prev = d.between(F.lit(ps), F.lit(pe))
    agg = cco.where(d.between(F.lit(ps), F.lit(e))).agg(
        F.sum(F.when(cur, F.col("order_revenue"))).alias("rev_c"),
        F.sum(F.when(prev, F.col("order_revenue"))).alias("rev_p"),
        F.count_if(cur).alias("ord_c"),
        F.count_if(prev).alias("ord_p"),
        F.count_distinct(F.when(cur, F.col("customer_id"))).alias("cus_c"),
        F.count_distinct(F.when(prev, F.col("customer_id"))).alias("cus_p"),
    )
    rows = F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(c).cast("double").alias("current"),
                 F.col(p).cast("double").alias("previous"))
        for name, c, p in (("revenue", "rev_c", "rev_p"), ("orders", "ord_c", "ord_p"),
                           ("customers", "cus_c", "cus_p"))
    ])
    out = agg.select(F.inline(rows))
    change = F.col("current") - F.col("previous")
    return out.select("measure", "current", "previous", change.alias("change"),
                      F.try_divide(change, F.when(F.col("previous") != 0, F.col("previous"))).alias("pct_change"))


def monthly_revenue_trend(cco: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Revenue, orders and distinct customers per month."""
    return in_range(cco, start, end).groupBy("year_month").agg(
        _money(F.sum("order_revenue")).alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
    )


def revenue_by_country(cco: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Revenue, customers, orders and revenue share per shipping country."""
    agg = in_range(cco, start, end).groupBy("country").agg(
        _money(F.sum("order_revenue")).alias("revenue"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
    )
    return agg.select("country", "revenue", "customers", "orders", share_of_total("revenue").alias("revenue_share"))


def segment_by_customer_type(cco: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Distinct customers per value segment and new or returning order type."""
    return in_range(cco, start, end).groupBy("customer_segment", "customer_type").agg(
        F.count_distinct("customer_id").cast("bigint").alias("customers")
    )


def churn_distribution(cco: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Distinct customers per churn label in display order."""
    agg = in_range(cco, start, end).groupBy("churn_risk").agg(
        F.count_distinct("customer_id").cast("bigint").alias("customers")
    )
    pos = F.array_position(F.array(*[F.lit(x) for x in CHURN_ORDER]), F.col("churn_risk"))
    order = F.when(pos > 0, pos).otherwise(F.lit(len(CHURN_ORDER) + 1)).cast("int")
    return agg.select("churn_risk", "customers", order.alias("sort_order")).orderBy("sort_order", "churn_risk")


def value_band_distribution(cco: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Distinct customers and their share per lifetime-value band."""
    agg = in_range(cco, start, end).groupBy("lifetime_value_band").agg(
        F.count_distinct("customer_id").cast("bigint").alias("customers")
    )
    return agg.select("lifetime_value_band", "customers", share_of_total("customers").alias("share"))


# Retention dashboard --------------------------------------------------------

def retention_scorecard(summary: DataFrame, revenue_col: str = "revenue_last_month") -> DataFrame:
    """Revenue of cooling and at-risk customers, its mean per at-risk customer, and insight coverage."""
    rev = F.col(revenue_col)
    at_risk = F.col("churn_risk") == "At Risk"
    agg = summary.agg(
        F.sum(F.when(F.col("churn_risk").isin(AT_RISK_LABELS), rev)).alias("revenue_at_risk"),
        F.sum(F.when(at_risk, rev)).alias("_risk_rev"),
        F.count_if(at_risk).alias("_risk_n"),
        F.count_if(F.col("ai_status") == "success").alias("_ok"),
        F.count(F.lit(1)).alias("_n"),
    )
    return agg.select(
        _money(F.col("revenue_at_risk")).alias("revenue_at_risk"),
        ratio(F.col("_risk_rev"), F.col("_risk_n")).alias("avg_revenue_at_risk"),
        ratio(F.col("_ok"), F.col("_n")).alias("insight_coverage"),
    )


def segment_churn_matrix(summary: DataFrame, revenue_col: str = "revenue_last_month") -> DataFrame:
    """Per segment: revenue and customers of at-risk and of cooling customers."""
    rev = F.col(revenue_col)
    zero = F.lit(0).cast(MONEY)
    risk, cool = F.col("churn_risk") == "At Risk", F.col("churn_risk") == "Cooling"
    return summary.where(F.col("churn_risk").isin(AT_RISK_LABELS)).groupBy("customer_segment").agg(
        _money(F.coalesce(F.sum(F.when(risk, rev)), zero)).alias("at_risk_revenue"),
        F.count_if(risk).cast("bigint").alias("at_risk_customers"),
        _money(F.coalesce(F.sum(F.when(cool, rev)), zero)).alias("cooling_revenue"),
        F.count_if(cool).cast("bigint").alias("cooling_customers"),
    )


def retention_strategy_mix(concierge: DataFrame) -> DataFrame:
    """Customers per class of retention strategy."""
    cls = keyword_class(F.col("strategy"), RETENTION_CLASSES, RETENTION_DEFAULT)
    return concierge.groupBy(cls.alias("strategy_class")).agg(F.count(F.lit(1)).cast("bigint").alias("customers"))


def at_risk_customers(summary: DataFrame, k: int = 50, revenue_col: str = "revenue_last_month") -> DataFrame:
    """Top cooling or at-risk customers with a successful insight, by last-month revenue."""
    rows = summary.where(F.col("churn_risk").isin(AT_RISK_LABELS) & (F.col("ai_status") == "success"))
    top = ranked_top(rows, [F.col(revenue_col).desc_nulls_last(), F.col("customer_id").asc()], k)
    return top.select(
        "rank", "customer_id", "customer_segment", "churn_risk", "lifetime_value_band",
        F.col(revenue_col).alias("revenue_last_month"), "revenue_this_month",
        _money(F.col("revenue_this_month") - F.col(revenue_col)).alias("trend"),
        "ai_insight",
    )


# Product dashboard ----------------------------------------------------------

def product_scorecard(cpo: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Revenue, units, mean price and mean margin over order lines."""
    return in_range(cpo, start, end).agg(
        _money(F.sum("item_revenue")).alias("revenue"),
        F.sum("units_sold").cast("bigint").alias("units"),
        F.avg("unit_price").cast("double").alias("avg_unit_price"),
        F.avg("margin_pct").cast("double").alias("avg_margin_pct"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )


def category_performance(cpo: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Revenue, revenue share, mean margin and units per category."""
    agg = in_range(cpo, start, end).groupBy("category").agg(
        _money(F.sum("item_revenue")).alias("revenue"),
        F.avg("margin_pct").cast("double").alias("avg_margin_pct"),
        F.sum("units_sold").cast("bigint").alias("units"),
    )
    return agg.select("category", "revenue", share_of_total("revenue").alias("revenue_share"),
                      "avg_margin_pct", "units")


def category_trend(cpo: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Revenue per month and category."""
    return in_range(cpo, start, end).groupBy("year_month", "category").agg(
        _money(F.sum("item_revenue")).alias("revenue")
    )


def top_products(cpo: DataFrame, k: int = 20, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Top products by revenue, grouped by name, category, sub-category and brand."""
    keys = ["product_name", "category", "sub_category", "brand"]
    agg = in_range(cpo, start, end).groupBy(*keys).agg(
        _money(F.sum("item_revenue")).alias("revenue"),
        F.sum("units_sold").cast("bigint").alias("units"),
        F.count_distinct("customer_id").cast("bigint").alias("buyers"),
        F.avg("margin_pct").cast("double").alias("avg_margin_pct"),
    )
    order = [F.col("revenue").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in keys]
    return ranked_top(agg, order, k).select("rank", *keys, "revenue", "units", "buyers", "avg_margin_pct")


def top_brands(cpo: DataFrame, k: int = 10, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Top brands by revenue."""
    agg = in_range(cpo, start, end).groupBy("brand").agg(_money(F.sum("item_revenue")).alias("revenue"))
    return ranked_top(agg, [F.col("revenue").desc_nulls_last(), F.col("brand").asc_nulls_last()], k).select(
        "rank", "brand", "revenue")


def top_sub_categories(cpo: DataFrame, k: int = 15, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Top sub-categories by units sold."""
    agg = in_range(cpo, start, end).groupBy("sub_category").agg(
        F.sum("units_sold").cast("bigint").alias("units"),
        _money(F.sum("item_revenue")).alias("revenue"),
    )
    order = [F.col("units").desc_nulls_last(), F.col("sub_category").asc_nulls_last()]
    return ranked_top(agg, order, k).select("rank", "sub_category", "units", "revenue")


def upsell_scorecard(cpo: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Share of order lines with a successful upsell, their revenue and mean margin."""
    ok = F.col("upsell_status") == "success"
    agg = in_range(cpo, start, end).agg(
        F.count_if(ok).alias("_ok"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(ok, F.col("item_revenue"))).alias("_rev"),
        F.avg(F.when(ok, F.col("margin_pct"))).alias("_margin"),
    )
    return agg.select(
        ratio(F.col("_ok"), F.col("_n")).alias("upsell_line_share"),
        _money(F.coalesce(F.col("_rev"), F.lit(0))).alias("upsell_revenue"),
        F.col("_margin").cast("double").alias("upsell_avg_margin_pct"),
    )


def upsell_type_mix(cpo: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Order lines with a successful upsell per advice class and category."""
    rows = in_range(cpo, start, end).where(F.col("upsell_status") == "success")
    cls = keyword_class(F.col("upsell_strategy"), UPSELL_CLASSES, UPSELL_DEFAULT)
    return rows.groupBy(cls.alias("upsell_class"), "category").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))


def upsell_leaderboard(cpo: DataFrame, k: int = 50, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Top enriched products by revenue with units, margin and their upsell advice."""
    rows = in_range(cpo, start, end).where(F.col("upsell_status") == "success")
    agg = rows.groupBy("product_id").agg(
        F.max("product_name").alias("product_name"),
        F.max("category").alias("category"),
        _money(F.sum("item_revenue")).alias("revenue"),
        F.sum("units_sold").cast("bigint").alias("units"),
        F.max("margin_pct").alias("margin_pct"),
        F.max("upsell_strategy").alias("upsell_strategy"),
    )
    order = [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()]
    return ranked_top(agg, order, k).select("rank", "product_id", "product_name", "category", "revenue", "units",
                                            "margin_pct", "upsell_strategy")


def sliced_revenue_summary(cco: DataFrame, segments: list[str] = ("Gold", "Platinum"),
                           country_contains: str = "land", start: str = "2024-04-01",
                           end: str = "2024-09-30") -> DataFrame:
    """The revenue tile under viewer filters: segment multi-select, country text search, date range.

    The filters are plain predicates ahead of the aggregate, so they reach
    the scan (and partition pruning on the order date) when the report is
    read from storage.
    """
    rows = in_range(cco, start, end).where(
        F.col("customer_segment").isin(list(segments))
        & F.coalesce(F.lower(F.col("country")).contains(country_contains.lower()), F.lit(False))
    )
    return rows.groupBy("country").agg(
        _money(F.sum("order_revenue")).alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
    )
