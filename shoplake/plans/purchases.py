"""What customers buy together, and who will buy again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.operators.hot_keys import join_hot_keys
from shoplake.session import stored


def bought_together(orders: DataFrame, items: DataFrame, products: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of products that share ``min_orders`` orders or more, with how much more often than chance.

    Lines of unknown orders or products are ignored, and a product counts once
    in each order. Products in fewer orders than that are left out before pairs
    are made, as no pair of theirs can qualify.
    """
    known = items.select("order_id", "product_id").join(orders.select("order_id"), "order_id", "left_semi")
    baskets = stored(join_hot_keys(known, products.select("product_id").distinct(), ["product_id"]).distinct(), "baskets")
    sold = baskets.groupBy("product_id").agg(F.count("*").alias("orders")).where(F.col("orders") >= min_orders)
    paired = join_hot_keys(baskets, sold, ["product_id"])
    side = lambda s: paired.select("order_id", F.col("product_id").alias(f"product_{s}"), F.col("orders").alias(f"orders_{s}"))
    pairs = (side("a").join(side("b"), "order_id").where("product_a < product_b")
             .groupBy("product_a", "product_b", "orders_a", "orders_b").agg(F.count("*").alias("orders_together")).where(F.col("orders_together") >= min_orders))
    total = baskets.select(F.count_distinct("order_id")).scalar()
    lift = F.col("orders_together") * total.cast("double") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


#: Weight, in customers, of the overall share in the share of a small class.
PRIOR = 20


def _past(orders: DataFrame, until: Column) -> DataFrame:
    """Each customer's class at a date: how many orders lie before it and how long ago the last one was, both by doubling."""
    doubling = lambda n: F.floor(F.log2(n.cast("double"))).cast("int")
    return (orders.where(F.col("order_date") <= until).groupBy("customer_id")
            .agg(doubling(F.count("*")).alias("often"), doubling(F.datediff(until, F.max("order_date")) + 1).alias("ago")))


def repurchase_scores(orders: DataFrame, until: Column, days: int = 90) -> DataFrame:
    """The probability that each customer orders within ``days`` days after ``until``; later orders have no influence.

    It is the share of customers who did so one period earlier, among those
    who then had ordered as often and as recently. Small classes lean towards
    the overall share, and empty ones get it.
    """
    earlier = F.date_sub(until, days)
    buyers = orders.where((F.col("order_date") > earlier) & (F.col("order_date") <= until)).select("customer_id", F.lit(1).alias("bought")).distinct()
    seen = _past(orders, earlier).join(buyers, "customer_id", "left").fillna(0, ["bought"])
    classes = seen.groupBy("often", "ago").agg(F.count("*").alias("customers"), F.sum("bought").alias("buyers"))
    # One row; without any earlier customer nothing is known, and both answers are equally likely.
    overall = classes.agg(F.coalesce(F.try_divide(F.sum("buyers"), F.sum("customers")), F.lit(0.5)).alias("overall")).scalar()
    share = (F.coalesce("buyers", F.lit(0)) + PRIOR * overall) / (F.coalesce("customers", F.lit(0)) + PRIOR)
    return _past(orders, until).join(classes, ["often", "ago"], "left").select("customer_id", share.alias("score"))


def scored_repurchases(orders: DataFrame, days: int = 90) -> tuple[DataFrame, DataFrame]:
    """Scores for the last ``days`` days of the data beside what happened in them, and scores for the days after the data."""
    dated = stored(orders.where("order_date IS NOT NULL").select("customer_id", "order_date"), "dated-orders")
    as_of = dated.select(F.max("order_date")).scalar()
    cutoff = F.date_sub(as_of, days)
    later = dated.where(F.col("order_date") > cutoff).select("customer_id", F.lit(True).alias("ordered_next")).distinct()
    past = (repurchase_scores(dated, cutoff, days).join(later, "customer_id", "left")
            .select("customer_id", F.coalesce("ordered_next", F.lit(False)).alias("ordered_next"), "score"))
    return past, repurchase_scores(dated, as_of, days)
