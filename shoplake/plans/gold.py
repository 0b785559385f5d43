"""Gold layer: customer and product dimensions, the order fact and reporting marts.

Per-customer facts (first order date, first month) are computed with a
grouped aggregate and joined back rather than with a window partitioned by
customer: one customer can place a large share of all orders, and the
aggregate combines map-side while adaptive execution splits a skewed join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.clean import MONEY
from shoplake.functions.masking import email_hash, initial, initials_name, mask_phone
from shoplake.operators.dedup import top_per_group
from shoplake.operators.hot_keys import join_hot_keys
from shoplake.operators.measures import band, round_half_up, within_trailing_months

# Lifetime value cut-offs for the customer segment, highest first.
SEGMENT_CUTS = [(10000, "Platinum"), (5000, "Gold"), (1000, "Silver")]
SEGMENT_DEFAULT = "Bronze"
# Lifetime value bands for analysts, highest first; negative values are Unknown.
VALUE_BANDS = [(10000, "10000+"), (5000, "5000-9999"), (1000, "1000-4999"), (0, "0-999")]
VALUE_BAND_DEFAULT = "Unknown"
# Days since the last purchase above which a customer is Churned, At Risk or Cooling.
CHURN_CUTS = [(365, "Churned"), (180, "At Risk"), (90, "Cooling")]
CHURN_DEFAULT = "Active"


def _now(now) -> Column:
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def churn_label(days: Column) -> Column:
    out = None
    for limit, label in CHURN_CUTS:
        cond = days > F.lit(limit)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(CHURN_DEFAULT))


def order_metrics(orders: DataFrame) -> DataFrame:
    """What the customer dimension takes from each customer's orders."""
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").alias("_ltv"),
        F.avg("total_amount").cast("double").alias("_avg"),
        F.max("order_date").alias("last_purchase_date"),
        F.min("order_date").alias("first_purchase_date"),
    )


def dim_customers(customers: DataFrame, orders: DataFrame, now=None, metrics: DataFrame | None = None) -> DataFrame:
    """Customer dimension: order metrics, value segment and churn risk.

    Orders are aggregated per customer before the join, unless their
    ``metrics`` are at hand. Days since the last purchase count up to the newest
    order date in the data, not the clock.
    """
    as_of = orders.select(F.max("order_date")).scalar()
    joined = customers.join(order_metrics(orders) if metrics is None else metrics, "customer_id", "left")
    ltv = F.coalesce(F.col("_ltv"), F.lit(0).cast(MONEY)).cast(MONEY)
    days = F.datediff(as_of, F.col("last_purchase_date")).cast("bigint")
    return joined.select(
        "customer_id", "first_name", "last_name",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
        "email", "phone", "city", "country", "created_date",
        F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
        ltv.alias("total_lifetime_value"),
        F.coalesce(F.col("_avg"), F.lit(0.0)).alias("avg_order_value"),
        "last_purchase_date", "first_purchase_date",
        days.alias("days_since_last_purchase"),
        band(ltv, SEGMENT_CUTS, SEGMENT_DEFAULT).alias("customer_segment"),
        churn_label(days).alias("churn_risk"),
        _now(now).alias("updated_at"),
    )


def dim_customers_analyst(dim: DataFrame) -> DataFrame:
    """Masked customer dimension: initials, hashed email, masked phone, value band; no money."""
    return dim.select(
        "customer_id",
        initial("first_name").alias("first_name"),
        initial("last_name").alias("last_name"),
        initials_name("first_name", "last_name").alias("customer_name"),
        email_hash("email").alias("email_hash"),
        mask_phone("phone").alias("phone_masked"),
        "city", "country", "created_date", "order_count",
        band(F.col("total_lifetime_value"), VALUE_BANDS, VALUE_BAND_DEFAULT).alias("lifetime_value_band"),
        "last_purchase_date", "first_purchase_date", "days_since_last_purchase",
        "customer_segment", "churn_risk", "updated_at",
    )


def margin_pct(price: Column, cost: Column) -> Column:
    """(price - cost) / price x 100 to two places, NULL unless both exist and price > 0."""
    # Wide decimals leave a quotient six places, which would round it twice; prices up to 10**11 keep fifteen.
    exact = lambda p, c: round_half_up((p - c) * 100 / p, 2)
    narrow = [c.try_cast("decimal(20,9)") for c in (price, cost)]
    return F.when(price > 0, F.coalesce(exact(*narrow), exact(price, cost)))


def dim_products(products: DataFrame, now=None) -> DataFrame:
    """Product dimension: margin percentage and an in-stock flag (the feed's own flag is ignored)."""
    return products.select(
        "product_id", "product_name", "category", "sub_category", "brand", "unit_price", "cost_price",
        margin_pct(F.col("unit_price"), F.col("cost_price")).alias("margin_pct"),
        "stock_quantity",
        F.coalesce(F.col("stock_quantity") > 0, F.lit(False)).alias("is_active"),
        "created_at",
        _now(now).alias("updated_at"),
    )


def first_order_flags(orders: DataFrame) -> DataFrame:
    """Per customer: whether any order is undated, and the earliest order date."""
    return orders.groupBy("customer_id").agg(
        F.max(F.col("order_date").isNull()).alias("_has_undated"),
        F.min("order_date").alias("_first_date"),
    )


def fct_orders(orders: DataFrame, items: DataFrame, now=None) -> DataFrame:
    """Order fact: line count, unweighted mean line price and a first-order flag.

    An order is first when it ranks first among the customer's orders by
    date with undated orders ahead; all orders on the first date are first.
    """
    lines = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.avg("unit_price").cast("double").alias("_avg_price"),
    )
    firsts = first_order_flags(orders)
    joined = orders.join(lines, "order_id", "left").join(firsts, "customer_id", "left")
    is_first = F.when(F.col("_has_undated"), F.col("order_date").isNull()).otherwise(
        F.col("order_date") == F.col("_first_date")
    )
    return joined.select(
        "order_id", "customer_id", "order_date", "status", "total_amount",
        F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint").alias("item_count"),
        F.coalesce(F.col("_avg_price"), F.lit(0.0)).alias("avg_item_price"),
        "shipping_city", "shipping_country",
        F.coalesce(is_first, F.lit(False)).alias("is_first_order"),
        _now(now).alias("updated_at"),
    )


def mart_revenue_summary(orders: DataFrame, now=None, firsts: DataFrame | None = None) -> DataFrame:
    """Monthly orders, customers, revenue and new against repeat customers per shipping country.

    Distinct counts are done in two aggregation levels (customer, then
    month x country) instead of several DISTINCT aggregates, which would
    multiply the rows shuffled. ``firsts`` has each customer's
    ``first_purchase_date`` where ``orders`` are only part of all.
    """
    dated = orders.where(F.col("order_date").isNotNull())
    if firsts is None:
        firsts = dated.groupBy("customer_id").agg(F.min("order_date").alias("first_purchase_date"))
    first_month = firsts.select("customer_id", F.trunc("first_purchase_date", "month").alias("_first"))
    per_customer = (
        dated.withColumn("summary_date", F.trunc("order_date", "month"))
        .groupBy("summary_date", F.col("shipping_country").alias("country"), "customer_id")
        .agg(
            F.count(F.lit(1)).alias("_orders"),
            F.sum("total_amount").alias("_revenue"),
            F.count("total_amount").alias("_priced"),
        )
        .join(first_month, "customer_id", "left")
    )
    agg = per_customer.groupBy("summary_date", "country").agg(
        F.sum("_orders").alias("order_count"),
        F.count(F.lit(1)).alias("unique_customers"),
        F.sum("_revenue").alias("gross_revenue"),
        F.sum("_priced").alias("_priced"),
        F.count_if(F.col("_first") == F.col("summary_date")).alias("new_customers"),
        F.count_if(F.col("_first") < F.col("summary_date")).alias("repeat_customers"),
    )
    avg = F.when(F.col("_priced") > 0, round_half_up(F.col("gross_revenue") / F.col("_priced"), 2))
    return agg.select(
        "summary_date", "country",
        F.col("order_count").cast("bigint").alias("order_count"),
        F.col("unique_customers").cast("bigint").alias("unique_customers"),
        F.col("gross_revenue").cast(MONEY).alias("gross_revenue"),
        avg.alias("avg_order_value"),
        F.col("new_customers").cast("bigint").alias("new_customers"),
        F.col("repeat_customers").cast("bigint").alias("repeat_customers"),
        _now(now).alias("updated_at"),
    )


def top_category(fct: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Each customer's category with the highest all-time line spend.

    NULL spend ranks lowest; ties go to the category first in ascending
    order, with a NULL category last.
    """
    lines = (
        items.select("order_id", "product_id", "subtotal")
        .join(fct.select("order_id", "customer_id"), "order_id")
        .join(products.select("product_id", "category"), "product_id")
    )
    spend = lines.groupBy("customer_id", "category").agg(F.sum("subtotal").alias("spend"))
    best = top_per_group(
        spend,
        ["customer_id"],
        [F.col("spend").isNull(), -F.col("spend"), F.col("category").isNull(), F.col("category")],
        ["category", "spend"],
    )
    return best.select(
        "customer_id",
        F.col("category").alias("top_category"),
        F.col("spend").cast(MONEY).alias("top_category_spend"),
    )


def mart_executive_summary(analyst: DataFrame, fct: DataFrame, top: DataFrame, now=None) -> DataFrame:
    """Per masked customer: top category, and orders and revenue in the data's latest month and the one before.

    Both months come from one conditional aggregate over a single scan; the
    fact has one row per order, so counting rows counts distinct orders.
    """
    current = F.trunc(fct.select(F.max("order_date")).scalar(), "month")
    previous = F.add_months(current, -1)
    month = F.trunc("order_date", "month")
    recent = fct.where((F.col("order_date") >= previous) & (F.col("order_date") < F.add_months(current, 1)))
    zero = F.lit(0).cast(MONEY)
    activity = recent.groupBy("customer_id").agg(
        F.count_if(month == current).alias("orders_this_month"),
        F.sum(F.when(month == current, F.col("total_amount"))).alias("revenue_this_month"),
        F.count_if(month == previous).alias("orders_last_month"),
        F.sum(F.when(month == previous, F.col("total_amount"))).alias("revenue_last_month"),
    )
    joined = analyst.join(top, "customer_id", "left").join(activity, "customer_id", "left")
    return joined.select(
        "customer_id", "customer_segment", "churn_risk", "city", "country",
        F.col("created_date").alias("customer_since"),
        "order_count", "last_purchase_date", "first_purchase_date", "days_since_last_purchase",
        "lifetime_value_band", "top_category", "top_category_spend",
        F.coalesce("orders_this_month", F.lit(0)).cast("bigint").alias("orders_this_month"),
        F.coalesce("revenue_this_month", zero).cast(MONEY).alias("revenue_this_month"),
        F.coalesce("orders_last_month", F.lit(0)).cast("bigint").alias("orders_last_month"),
        F.coalesce("revenue_last_month", zero).cast(MONEY).alias("revenue_last_month"),
        _now(now).alias("updated_at"),
    )


def rpt_cco_dashboard(fct: DataFrame, analyst: DataFrame, months: int = 24) -> DataFrame:
    """Order-grain customer report over the trailing ``months`` of data, with customer labels."""
    anchor = fct.select(F.max("order_date")).scalar()
    window = fct.where(within_trailing_months(F.col("order_date"), anchor, months))
    labels = analyst.select("customer_id", "customer_segment", "churn_risk", "lifetime_value_band")
    unknown = F.lit("Unknown")
    # The fact already lies by customer; dealt anew, a customer with many orders can be split.
    return join_hot_keys(window, labels, ["customer_id"], "left").select(
        "order_id", "order_date",
        F.date_format("order_date", "yyyy-MM").alias("year_month"),
        "customer_id",
        F.col("total_amount").alias("order_revenue"),
        "item_count", "avg_item_price",
        F.col("shipping_country").alias("country"),
        F.when(F.col("is_first_order"), F.lit("New")).otherwise(F.lit("Returning")).alias("customer_type"),
        F.coalesce("customer_segment", unknown).alias("customer_segment"),
        F.coalesce("churn_risk", unknown).alias("churn_risk"),
        F.coalesce("lifetime_value_band", unknown).alias("lifetime_value_band"),
    )


def rpt_cpo_dashboard(items: DataFrame, fct: DataFrame, products: DataFrame, upsell: DataFrame,
                      months: int = 24) -> DataFrame:
    """Order-line product report over the trailing ``months``: current catalogue attributes,
    the line's own price and discount, margin and upsell advice."""
    anchor = fct.select(F.max("order_date")).scalar()
    orders = fct.where(within_trailing_months(F.col("order_date"), anchor, months)).select(
        "order_id", "order_date", "customer_id"
    )
    catalogue = products.select("product_id", "product_name", "category", "sub_category", "brand", "margin_pct")
    advice = upsell.select(
        "product_id", "upsell_strategy", F.col("generation_status").alias("upsell_status")
    )
    # The small sides meet first, so that a product on many lines is joined once and can be split.
    described = catalogue.join(advice, "product_id", "left")
    lines = join_hot_keys(items.join(orders, "order_id"), described, ["product_id"])
    return lines.select(
        "order_item_id", "order_date",
        F.date_format("order_date", "yyyy-MM").alias("year_month"),
        "customer_id", "product_id", "product_name", "category", "sub_category", "brand",
        F.col("quantity").alias("units_sold"),
        "unit_price", "discount",
        F.col("subtotal").alias("item_revenue"),
        "margin_pct", "upsell_strategy", "upsell_status",
    )
