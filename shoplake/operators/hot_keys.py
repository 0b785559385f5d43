"""A join that Spark can balance when one key holds much of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_hot_keys(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on keys of which one may hold a large share of ``left``.

    A grouped ``right`` already lies by its keys, so Spark would join it in
    place and could not split a hot key. A further key, derived from the
    others, makes it deal both sides anew, and adaptive execution then splits
    oversized partitions.
    """
    extra = F.xxhash64(*on)
    return left.withColumn("hash of keys", extra).join(right.withColumn("hash of keys", extra), [*on, "hash of keys"], how).drop("hash of keys")
