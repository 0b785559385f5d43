"""Numbered pages over reports too long to show at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.ranking import with_global_rank


def order_pages(report: DataFrame, page_size: int = 50) -> DataFrame:
    """The order report in pages, newest day first and by order id within a day.

    Rows are numbered over a sort that is spread over many tasks, so no task
    holds a whole day.
    """
    shown = report.select("order_id", "order_date", "customer_id", "order_revenue")
    place = F.col("place") - 1
    return with_global_rank(shown, [F.col("order_date").desc(), F.col("order_id")], "place").select(
        (F.floor(place / page_size) + 1).cast("bigint").alias("page"), (place % page_size + 1).cast("int").alias("position"), *shown.columns)


def store_pages(pages: DataFrame, folder: str) -> None:
    """Write the pages in order, each page in one file, and an index of the pages that each file holds."""
    pages.repartitionByRange("page").sortWithinPartitions("page", "position").write.parquet(f"{folder}/pages")
    held = pages.sparkSession.read.parquet(f"{folder}/pages").groupBy(F.col("_metadata.file_path").alias("file"))
    held.agg(F.min("page").alias("first_page"), F.max("page").alias("last_page")).coalesce(1).write.parquet(f"{folder}/index")


def read_page(spark: SparkSession, folder: str, page: int) -> DataFrame:
    """One stored page, read from the file that holds it."""
    pages, index = spark.read.parquet(f"{folder}/pages"), spark.read.parquet(f"{folder}/index")
    found = [r.file for r in index.where((F.col("first_page") <= page) & (F.col("last_page") >= page)).collect()]
    return spark.read.schema(pages.schema).parquet(*found).where(F.col("page") == page) if found else pages.limit(0)
