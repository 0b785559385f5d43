"""Spark session helpers shared by jobs, tests and tools."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, app: str = "shoplake") -> SparkSession:
    """A local session tuned for small runs: few shuffle partitions, AQE, UTC clock, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The folder for written intermediate tables and checkpoints, shared by the driver and all executors.

    It lies in the session's ``spark.checkpoint.dir``. Without that setting a
    session on one machine gets a folder of its own there; a cluster session
    stops with an error, because no local folder reaches every executor.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not context.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors can reach.")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="shoplake-"))
    return context.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """The path of a new folder for one run of one job; Spark makes it on the first write."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex}"


def stored(table: DataFrame, label: str) -> DataFrame:
    """The table, written to the shared work folder and read back, so that its readers do not compute it again."""
    path = new_run_dir(table.sparkSession, label)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
