"""Exact order statistics without a global window.

A window ordered over the whole table moves every row into one task. Here
the rows are range-sorted across many tasks instead and written with their
place within the task; a table of per-task row counts (one row per task, so
its size is bounded by the partition count) turns places into global ranks.
Both are read from what was written: sorting a second time could cut the
ranges elsewhere and lose or repeat ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplake.session import stored


def with_global_rank(df: DataFrame, order: list[Column], rank_name: str = "_rank") -> DataFrame:
    """``df`` plus a 1-based position in ``order`` (ties get distinct, arbitrary positions)."""
    tagged = stored(df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_id")
    ), "ranked-rows")
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first_id"))
    # Running offset per partition over at most one row per partition.
    offsets = counts.select(
        "_part", "_first_id",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    ranked = tagged.join(F.broadcast(offsets), "_part")
    rank = F.coalesce(F.col("_offset"), F.lit(0)) + (F.col("_id") - F.col("_first_id")) + 1
    return ranked.select(*df.columns, rank.alias(rank_name))


def value_at_rank(df: DataFrame, value: str, order: list[Column], position: Column) -> Column:
    """The ``value`` of the row at 1-based ``position`` in ``order``, as a scalar column."""
    ranked = with_global_rank(df.select(value), order)
    return ranked.where(F.col("_rank") == position).select(F.max(value)).scalar()
