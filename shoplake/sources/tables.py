"""Scans and writes.

Tables are Parquet folders or files named after the table under a data
folder. Raw CSV feeds are read positionally under their fixed layouts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from shoplake.sources.layouts import FEED_COLUMNS, feed_schema


# Sentinel null marker: with it an unquoted empty field reads as NULL while a
# quoted empty field ("") stays an empty string, as in the landed files.
UNQUOTED_EMPTY = "\u0001"
#: A task reads so many bytes of a table. Sorted by key, as cleaning does, they fill many times as much memory.
#: The session's own setting goes first.
SCAN_BYTES, SCAN_SETTING = 32 << 20, "spark.sql.files.maxPartitionBytes"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def as_instants(df: DataFrame) -> DataFrame:
    """Read zone-less timestamps as UTC instants (the session clock is UTC)."""
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)]
    if not ntz:
        return df
    return df.withColumns({c: F.col(c).cast("timestamp") for c in ntz})


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the store that the path names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table from a data folder; zone-less timestamps become UTC instants."""
    if SCAN_SETTING not in spark.conf.getAll:
        spark.conf.set(SCAN_SETTING, SCAN_BYTES)
    return as_instants(spark.read.parquet(table_path(data_dir, name)))


def read_raw_csv(spark: SparkSession, path: str, entity: str, multiline: bool = True) -> DataFrame:
    """Positional all-string scan of a landed CSV feed.

    One header line is skipped, quoted fields may hold newlines and doubled
    quotes, short rows are padded with NULL and extra fields are dropped.
    Each row records the name of the file that held it in ``source_file``.
    Quoted newlines stop a file from being split across tasks, so pass
    ``multiline=False`` for large files known to be single-line. In files
    whose rows end in CR LF, a CR LF inside a value is read as a line feed.
    """
    df = (
        spark.read.schema(feed_schema(entity))
        .option("header", True)
        .option("multiLine", multiline)
        .option("escape", '"').option("nullValue", UNQUOTED_EMPTY)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .csv(path)
    )
    return df.select(*FEED_COLUMNS[entity], F.col("_metadata.file_name").alias("source_file"))


def landed_delta_files(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    """``path``, name (``source_file``) and arrival time (``landed_at``) of each ``*_<entity>_delta.csv`` file, without reading any."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", f"*_{entity}_delta.csv").option("recursiveFileLookup", True).load(folder))
    return files.select("path", F.element_at(F.split("path", "/"), -1).alias("source_file"), F.col("modificationTime").alias("landed_at"))


def read_delta_csv(spark: SparkSession, paths: list[str], entity: str) -> DataFrame:
    """Late files of one entity, stamped with name and arrival time.

    Fields are read by position and columns added later are dropped. Arrival
    time is the file's modification time. No files give an empty table.
    """
    schema = feed_schema(entity)
    if not paths:
        return spark.createDataFrame([], schema).withColumns({"source_file": F.lit(None).cast("string"), "landed_at": F.lit(None).cast("timestamp")})
    df = (
        spark.read.schema(schema)
        .option("header", True).option("multiLine", True)
        .option("escape", '"').option("nullValue", UNQUOTED_EMPTY)
        .csv(paths)
    )
    return df.select(
        *FEED_COLUMNS[entity],
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_by: list[str] | None = None) -> None:
    """Write a query result to a new folder.

    ``partition_by`` lays files out in folders for partition pruning, and
    ``sort_by`` orders rows inside each file so Parquet min/max statistics
    skip row groups on those columns.
    """
    out = df
    if partition_by:
        # Rows of a folder come together, but one that is large is split among tasks.
        out = out.hint("rebalance", *[F.col(c) for c in partition_by])
    if sort_by or partition_by:
        out = out.sortWithinPartitions(*((partition_by or []) + (sort_by or [])))
    writer = out.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def month_start(col: Column | str) -> Column:
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")


def append_log(df: DataFrame, path: str, day_column: str) -> None:
    """Append rows to a day-partitioned log, creating it on first use and never wiping it."""
    out = df.withColumn("log_date", F.to_date(F.col(day_column)))
    out.write.mode("append").partitionBy("log_date").parquet(path)


def read_log(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a day-partitioned log; an absent log reads as an empty typed table."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


VERSIONS = "path string, written_at timestamp"


def replace_table(df: DataFrame, root: str) -> None:
    """Write a new version of the table under ``root``, then make it the current one by a row in the version log."""
    path = f"{root}/versions/{uuid.uuid4().hex}"
    write_table(df, path)
    version = df.sparkSession.range(1).select(F.lit(path).alias("path"), F.current_timestamp().alias("written_at"))
    append_log(version, f"{root}/log", "written_at")


def current_table(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The newest whole version under ``root``; an empty table before the first."""
    newest = read_log(spark, f"{root}/log", VERSIONS).agg(F.max_by("path", "written_at")).first()[0]
    return spark.read.schema(schema).parquet(newest) if newest else spark.createDataFrame([], schema)


def read_json_lines(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Each line of a folder's ``.json`` files: ``source_file``, the ``line`` as it stands, its ``row`` and the ``reason`` if it has none.

    A line must be one whole JSON object whose values fit the types of
    ``schema``. Fields that it lacks are NULL.
    """
    lines = (spark.read.option("pathGlobFilter", "*.json").option("lineSep", "\n").text(folder)
             .select(F.col("_metadata.file_name").alias("source_file"), F.col("value").alias("line")))
    # In brackets, text behind the object is an error as well.
    whole = F.try_parse_json(F.concat(F.lit("["), "line", F.lit("]")))
    is_object = F.schema_of_variant(whole).startswith("ARRAY<OBJECT") & F.try_variant_get(whole, "$[1]", "variant").isNull()
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "unfit"}
    parsed = lines.select("*", F.coalesce(is_object, F.lit(False)).alias("whole"), F.from_json("line", StructType([*schema.fields, StructField("unfit", StringType())]), options).alias("row"))
    reason = F.when(~F.col("whole"), F.lit("not one JSON object")).when(F.col("row.unfit").isNotNull(), F.lit("a value of another type"))
    return parsed.select("source_file", "line", F.when(reason.isNull(), F.struct(*[F.col("row")[c].alias(c) for c in schema.names])).alias("row"), reason.alias("reason"))
