"""Tables stored in buckets of their keys, so that a change writes only what it touches.

A version of a table is a folder with the rows it wrote and an index that names
the folders of every bucket, also those that older versions wrote: the bucket as
it was written whole, then its changed rows, the newest last. Versions are never
changed, so readers of an old one are not disturbed.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.sources.tables import write_table

BUCKET = "key_bucket"
#: Buckets in this many folders are written whole by the next merge, so that reading them stays cheap.
MOST_FOLDERS = 8


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def read_index(spark: SparkSession, version: str) -> Row:
    """``buckets``, their number; ``places``, the folders of each that has rows; the table's ``key`` and ``columns``."""
    return spark.read.parquet(f"{version}/_index").first()


def write_buckets(rows: DataFrame, key: str, version: str, buckets: int, previous: str | None = None, changes_only: bool = False) -> None:
    """Write ``rows`` as the whole contents of their buckets; all other buckets stay as ``previous`` has them.

    With ``changes_only``, the other rows of these buckets stay as well, and
    ``rows`` holds each of its keys once.
    """
    spark, placed = rows.sparkSession, rows.withColumn(BUCKET, bucket_of(key, buckets))
    write_table(placed, f"{version}/rows", [BUCKET])
    places = dict(read_index(spark, previous).places) if previous else {}
    written = spark.read.schema(placed.schema).parquet(f"{version}/rows").select(BUCKET).distinct().collect()
    places |= {r[0]: [*(places.get(r[0], []) if changes_only else []), f"{version}/rows/{BUCKET}={r[0]}"] for r in written}
    index = [(buckets, places, key, rows.schema.json())]
    (spark.createDataFrame(index, "buckets int, places map<int,array<string>>, key string, columns string")
     .coalesce(1).write.parquet(f"{version}/_index"))


def read_buckets(spark: SparkSession, version: str, only: list[int] | None = None) -> DataFrame:
    """A version's rows, or those of some buckets; columns added since a bucket was written are NULL in it."""
    index = read_index(spark, version)
    places = [folders for bucket, folders in sorted(index.places.items()) if only is None or bucket in only]
    columns = StructType.fromJson(json.loads(index.columns))
    if not places:
        return spark.createDataFrame([], columns)
    whole, *later = [spark.read.schema(columns).parquet(*[f[age] for f in places if len(f) > age]) for age in range(max(map(len, places)))]
    if not later:
        return whole
    changed = reduce(DataFrame.union, [rows.select(index.key, F.lit(age).alias("age"), F.struct(*columns.names).alias("row")) for age, rows in enumerate(later)])
    newest = changed.groupBy(index.key).agg(F.max_by("row", "age").alias("row")).select("row.*")
    return whole.join(changed.select(index.key), index.key, "left_anti").select(columns.names).union(newest)


def changes_between(spark: SparkSession, old: str, new: str, key: str, values: list[str]) -> DataFrame:
    """``key`` and the ``values`` as ``old`` and ``new`` structs, for keys on which two versions differ.

    Only buckets that were written in between are read, and only the keys that
    were, where no bucket was written whole.
    """
    before, after = read_index(spark, old).places, read_index(spark, new).places
    differ = [b for b in {*before, *after} if before.get(b) != after.get(b)]
    side = lambda version, name: read_buckets(spark, version, differ).select(key, F.struct(*values).alias(name))
    sides = [side(old, "old"), side(new, "new")]
    if differ and all(b in before and after[b][:len(before[b])] == before[b] for b in differ):
        added = [folder for b in differ for folder in after[b][len(before[b]):]]
        keys = spark.read.schema(sides[1].select(key).schema).parquet(*added)
        sides = [rows.join(keys, key, "left_semi") for rows in sides]
    return sides[0].join(sides[1], key, "full").where(~F.col("old").eqNullSafe(F.col("new")))


def replace_rows(spark: SparkSession, key: str, version: str, previous: str, keys: DataFrame, rows: DataFrame) -> None:
    """A new version in which ``rows`` stand for all that ``previous`` has of ``keys``."""
    buckets = read_index(spark, previous).buckets
    touched = [r[0] for r in keys.select(bucket_of(key, buckets)).distinct().collect()]
    others = read_buckets(spark, previous, touched).join(keys.select(key), key, "left_anti")
    write_buckets(others.select(rows.columns).unionByName(rows), key, version, buckets, previous)
