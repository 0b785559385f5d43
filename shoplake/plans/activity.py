"""Active customers of any range of days, from one small summary for each day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The estimates' standard error is about 0.8 % with 2**14 registers.
REGISTER_BITS = 14


def daily_customers(orders: DataFrame) -> DataFrame:
    """``day`` and a mergeable sketch of the ``customers`` who ordered on it."""
    return (orders.where("order_date IS NOT NULL").groupBy(F.col("order_date").alias("day"))
            .agg(F.hll_sketch_agg("customer_id", REGISTER_BITS).alias("customers")))


def customers_in(days: DataFrame, ranges: DataFrame) -> DataFrame:
    """``ranges`` (``first_day``, ``last_day`` and more) with their ``approx_customers``, both days included.

    Only the summaries ``days`` are read. A range without any order has none.
    """
    held = ranges.select("*", F.explode(F.sequence("first_day", "last_day")).alias("day")).join(days, "day")
    return held.groupBy(*ranges.columns).agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("approx_customers"))


def active_customers(days: DataFrame, windows: tuple[int, ...] = (7, 30, 365)) -> DataFrame:
    """Customers active in the week, month and year that end on each day with orders."""
    length = F.explode(F.array(*map(F.lit, windows)))
    ranges = days.select("day", length.alias("window_days")).select(F.date_sub("day", F.col("window_days") - 1).alias("first_day"), F.col("day").alias("last_day"), "window_days")
    return customers_in(days, ranges).select(F.col("last_day").alias("day"), "window_days", "approx_customers")
