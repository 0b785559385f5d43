"""Loading model replies from files of JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from shoplake.session import stored
from shoplake.sources.tables import append_log, current_table, read_json_lines, replace_table

REPLIES = StructType([StructField("reply_id", LongType()), *(StructField(c, StringType()) for c in ("subject_type", "subject_id", "prompt", "raw_text", "status")),
                      StructField("generated_at", TimestampType())])


def load_replies(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Replace the replies table under ``root`` by a folder's good lines; returns lines and characters by file.

    Rejected lines are appended to the table ``rejected`` with their file and
    reason. If anything fails, the old table stays the current one.
    """
    lines = stored(read_json_lines(spark, folder, REPLIES), "reply-lines")
    rejected = lines.where("reason IS NOT NULL").select("source_file", "line", "reason", F.current_timestamp().alias("loaded_at"))
    append_log(rejected, f"{root}/rejected", "loaded_at")
    replace_table(lines.where("reason IS NULL").select("row.*"), root)
    length = sum((F.coalesce(F.char_length(f"row.{c}"), F.lit(0)) for c in ("prompt", "raw_text", "status")), F.lit(0))
    return lines.groupBy("source_file").agg(
        F.count("*").alias("lines"), F.count_if(F.col("reason").isNull()).alias("loaded_rows"), F.count_if(F.col("reason").isNotNull()).alias("rejected_rows"),
        F.coalesce(F.sum(F.when(F.col("reason").isNull(), length)), F.lit(0)).cast("bigint").alias("text_length"))


def replies(spark: SparkSession, root: str) -> DataFrame:
    """The replies table as the last load left it."""
    return current_table(spark, root, REPLIES)
