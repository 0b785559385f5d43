"""Global ranks over many sorted partitions."""

from pyspark.sql import functions as F

from shoplake.operators.ranking import value_at_rank, with_global_rank


def test_wide_rows_keep_their_ranks(spark):
    """Text makes the rows wide, so that partitions are cut and joined by size."""
    rows = spark.range(200_000).select(F.col("id"), F.xxhash64("id").alias("order"), F.repeat(F.sha2(F.col("id").cast("string"), 512), 4).alias("text"))
    ranked = with_global_rank(rows, [F.col("order").desc()])
    found = ranked.agg(F.count("*"), F.count_distinct("_rank"), F.min("_rank"), F.max("_rank"), F.sum(F.length("text"))).first()
    assert tuple(found) == (200_000, 200_000, 1, 200_000, 200_000 * 512)
    expected = [r.id for r in rows.orderBy(F.desc("order")).limit(50).collect()]
    assert [r.id for r in ranked.where("_rank <= 50").orderBy("_rank").collect()] == expected


def test_ties_and_empty_tables(spark):
    rows = spark.createDataFrame([(3, "a"), (None, "b"), (3, "c"), (1, None)], "n int, _other string")
    ranked = with_global_rank(rows, [F.col("n").asc_nulls_last()]).orderBy("_rank").collect()
    assert [(r.n, r._rank) for r in ranked] == [(1, 1), (3, 2), (3, 3), (None, 4)]
    assert with_global_rank(rows.where("n > 5"), [F.col("n")]).count() == 0
    assert rows.select(value_at_rank(rows, "n", [F.col("n").desc_nulls_last()], F.lit(3)).alias("third")).first().third == 1
