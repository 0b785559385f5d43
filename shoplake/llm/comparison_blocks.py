"""Bringing together rows that share a key, in groups of bounded size, to compare them with array operations."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.hot_keys import join_hot_keys
from shoplake.session import stored

#: The columns by which to group the result of ``meet_by_key``.
GROUP = ["group", "low", "high"]


def meet_by_key(keyed: DataFrame, items: Sequence[str], size: int = 1024) -> DataFrame:
    """The ``items`` columns by ``GROUP``, such that any two rows with a common ``key`` are in one group of about twice ``size`` rows at most.

    Keys held once are left out. Rows of rare keys share a group with those of
    other keys. The rows of a key with more than ``size`` are dealt into blocks,
    and each pair of blocks is a group from ``low`` to ``high``; ``own`` is the
    block of the row. Two rows of one block meet in all its groups.
    """
    keyed = stored(keyed, "keyed-items")
    held = stored(keyed.groupBy("key").agg(F.count("*").alias("holders")).where("holders > 1"), "shared-keys")
    groups = 1 + 2 * (held.where(F.col("holders") <= size).agg(F.sum("holders")).first()[0] or 0) // size
    few, blocks = F.col("holders") <= size, F.ceil(F.col("holders") / size).cast("int")
    dealt = join_hot_keys(keyed, held, ["key"]).select(
        *items, F.when(few, F.pmod(F.xxhash64(F.lit("group"), "key"), F.lit(groups))).otherwise(F.col("key")).alias("group"),
        F.when(few, F.lit(-1)).otherwise(F.pmod(F.xxhash64(F.lit("block"), *items), blocks).cast("int")).alias("own"),
        F.explode(F.when(few, F.array(F.lit(-1))).otherwise(F.sequence(F.lit(0), blocks - 1))).alias("with"))
    return dealt.select(*items, "group", "own", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high"))


def least_reached(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of the numbers below ``count`` the smallest one that the links between ``a`` and ``b`` reach from it."""
    label = np.arange(count)
    while True:
        least = label.copy()
        np.minimum.at(least, a, label[b])
        np.minimum.at(least, b, label[a])
        least = least[least]
        if np.array_equal(least, label):
            return label
        label = least
