"""Keeping one row per key.

The winner per key is found with a grouped ``max`` over a struct of the
ordering columns followed by the payload. Struct comparison is field by
field with NULL lowest, which is exactly "greatest by these columns, NULL
lowest". Unlike a window, the aggregate combines map-side, so a key that
holds a large share of all rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: Column, order_by: list[str], key_name: str = "_key") -> DataFrame:
    """One row per ``key``: the greatest by ``order_by`` (in order, each descending, NULL lowest).

    All columns of ``df`` are returned plus the key under ``key_name``. When
    the ordering columns are all of the row, equal winners are identical rows.
    """
    payload = [c for c in df.columns if c not in order_by]
    best = F.max(F.struct(*[F.col(c) for c in order_by + payload])).alias("_best")
    return df.withColumn(key_name, key).groupBy(key_name).agg(best).select(
        key_name, *[F.col(f"_best.{c}").alias(c) for c in df.columns]
    )


def top_per_group(df: DataFrame, group: list[str], rank_by: list[Column], payload: list[str]) -> DataFrame:
    """One row per group: the least struct of ``rank_by`` expressions, carrying ``payload`` columns.

    Build ``rank_by`` so that the wanted row is the smallest (negate measures
    for "highest first", add NULL flags for NULL placement).
    """
    ranked = F.min(F.struct(*[r.alias(f"_r{i}") for i, r in enumerate(rank_by)],
                            *[F.col(p) for p in payload])).alias("_best")
    return df.groupBy(*group).agg(ranked).select(*group, *[F.col(f"_best.{p}").alias(p) for p in payload])
