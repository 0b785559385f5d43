"""A uniform random shuffle into shards of exact size.

Documents lie in blocks. How many of each block's rows go to each shard is
drawn first: a communication matrix of hypergeometric counts, whose columns
sum to the exact shard sizes. Each block then orders its rows at random and
deals them out by its line of the matrix, and each shard orders what it gets
at random again. Only ids, sizes and checksums are shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import new_run_dir


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items taken without replacement are good.

    The distribution is summed outward from its mode to 12 standard
    deviations, beyond which a double holds no weight. It takes populations
    of any size.
    """
    low, high, total = max(0, draws - bad), min(draws, good), good + bad
    if low == high:
        return low
    mode = min(high, max(low, (draws + 1) * (good + 1) // (total + 2)))
    reach = 12 + int(12 * (draws * (good / total) * (bad / total) * ((total - draws) / max(1, total - 1))) ** 0.5)
    k = np.arange(max(low, mode - reach), min(high, mode + reach), dtype=float)
    growth = (good - k) * (draws - k) / ((k + 1) * (bad - draws + k + 1))
    up, down = np.cumprod(growth[k >= mode]), np.cumprod(1 / growth[k < mode][::-1])[::-1]
    weights = np.cumsum(np.concatenate([down, [1.0], up]))
    return max(low, mode - reach) + int(np.searchsorted(weights, rng.random() * weights[-1], side="right"))


def communication_matrix(rng: np.random.Generator, blocks: Sequence[int], shards: Sequence[int]) -> list[list[int]]:
    """Rows each block sends to each shard; lines sum to ``blocks`` and columns to ``shards``."""
    left, matrix = list(shards), []
    for rows in blocks:
        line, others = [], sum(left)
        for s, room in enumerate(left):
            others -= room
            line.append(draw_hypergeometric(rng, room, others, rows))
            rows -= line[s]
        left = [room - sent for room, sent in zip(left, line)]
        matrix.append(line)
    return matrix


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's ``doc_id``, ``size`` (text bytes and 8), ``text_crc32``, ``shard`` and ``slot``.

    Shard sizes differ by one row at most, and the slots of a shard run from 0
    without gaps. Randomness comes from hashes of id and seed, so a lost task
    computes the same rows again. NULL texts have no bytes; an empty table
    gives an empty result; repeated rows are placed one by one.
    """
    spark = docs.sparkSession
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    block = F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(blocks)).cast("int")
    held = {r["block"]: r["count"] for r in docs.groupBy(block.alias("block")).count().collect()}
    sizes, total = [held.get(b, 0) for b in range(blocks)], sum(held.values())
    matrix = communication_matrix(np.random.default_rng(seed), sizes, [total // shards + (s < total % shards) for s in range(shards)])
    # One line for each block: at which rank in the block each shard's rows end.
    lines = json.dumps([{"block": b, "ends": np.cumsum(line).tolist()} for b, line in enumerate(matrix)])
    dealt = spark.range(1).select(F.inline(F.from_json(F.lit(lines), "array<struct<block:int,ends:array<bigint>>>")))

    body = F.coalesce(text, F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(body) + 8).cast("long").alias("size"), F.crc32(body).alias("text_crc32"), block.alias("block"))
    order = lambda salt: [F.xxhash64(F.lit(seed), F.lit(salt), "doc_id"), "doc_id", "text_crc32", "size"]
    rank = F.row_number().over(Window.partitionBy("block").orderBy(*order("block"))) - 1
    sent = (rows.withColumn("rank", rank).join(F.broadcast(dealt), "block")
            .withColumn("shard", F.size(F.filter("ends", lambda end: end <= F.col("rank"))))
            # A shard's random order is sorted in parts, so that no task holds a whole shard.
            .withColumn("part", F.pmod(F.xxhash64(F.lit(seed), F.lit("part"), "doc_id"), F.lit(-(-blocks // shards))).cast("int"))
            .select("doc_id", "size", "text_crc32", "shard", "part"))
    exchanged = new_run_dir(spark, "shards")
    sent.write.parquet(exchanged)
    sent = spark.read.schema(sent.schema).parquet(exchanged)
    ahead = (sent.groupBy("shard", "part").count()
             .select("shard", "part", (F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - F.col("count")).alias("ahead")))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy(*order("shard"))) - 1
    return sent.withColumn("place", place).join(F.broadcast(ahead), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") + F.col("ahead")).alias("slot"))
