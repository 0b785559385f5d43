"""Which late file changed the reported revenue of which month and country."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.clean import MONEY
from shoplake.operators.ranking import with_global_rank
from shoplake.plans import merge


def revenue_restatements(orders: DataFrame, deltas: DataFrame, now=None) -> DataFrame:
    """Change of revenue and orders per late file, month and country, and the revenue after it.

    Files are numbered in the order in which they are applied. Each order's
    states follow from the files that hold it, and each state moves its amount
    from the group it was in to the one it is in.
    """
    order = F.struct(F.col("landed_at"), F.col("source_file").alias("file"))
    files = deltas.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"))
    numbered = with_global_rank(files, [F.col("landed_at"), F.col("source_file")], "file_number").withColumn("_order", order)

    rules = merge.silver_orders_merge(now)
    changes = merge.change_rows(deltas, rules).select("order_id", "_order", "order_date", "total_amount", "shipping_country")
    known = orders.join(changes.select("order_id"), "order_id", "left_semi").select(
        "order_id", F.lit(None).cast(changes.schema["_order"].dataType).alias("_order"), "order_date", "total_amount", "shipping_country")
    # An order has one row for each file that holds it, and one for its state before them.
    so_far = Window.partitionBy("order_id").orderBy(F.col("_order").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    step = Window.partitionBy("order_id").orderBy(F.col("_order").asc_nulls_first())
    states = known.unionByName(changes).select(
        "order_id", "_order", F.first("order_date").over(so_far).alias("day"), F.last("total_amount", True).over(so_far).alias("amount"),
        F.last("shipping_country", True).over(so_far).alias("country"))
    state = F.struct(F.coalesce("amount", F.lit(0).cast(MONEY)).alias("amount"), "country", F.lit(1).alias("orders"))
    moves = states.where("day IS NOT NULL").select("_order", F.trunc("day", "month").alias("month"), state.alias("after"), F.lag(state).over(step).alias("before"))
    signed = lambda side, sign: F.struct(F.col(f"{side}.country").alias("country"), (sign * F.col(f"{side}.amount")).alias("amount"), (sign * F.col(f"{side}.orders")).alias("orders"))
    parts = F.filter(F.array(signed("after", 1), F.when(F.col("before").isNotNull(), signed("before", -1))), lambda p: p.isNotNull())
    moved = (moves.where("_order IS NOT NULL").select("_order", "month", F.explode(parts).alias("part"))
             .groupBy("_order", "month", F.col("part.country").alias("country"))
             .agg(F.sum("part.amount").alias("revenue_change"), F.sum("part.orders").alias("orders_change")).where("revenue_change != 0 OR orders_change != 0"))

    # What follows has one row for each file and group.
    group = F.struct("month", "country").alias("group")
    base = (orders.where("order_date IS NOT NULL").groupBy(F.struct(F.trunc("order_date", "month").alias("month"), F.col("shipping_country").alias("country")).alias("group"))
            .agg(F.sum("total_amount").alias("revenue_before")))
    changed = moved.join(numbered, "_order").withColumn("group", group).join(base, "group", "left")
    after = F.sum("revenue_change").over(Window.partitionBy("group").orderBy("file_number")) + F.coalesce("revenue_before", F.lit(0))
    return changed.select("source_file", "month", "country", F.col("file_number").cast("int").alias("file_number"), "landed_at",
                          F.col("revenue_change").cast(MONEY).alias("revenue_change"), F.col("orders_change").cast("bigint").alias("orders_change"),
                          after.cast(MONEY).alias("revenue_after"))
