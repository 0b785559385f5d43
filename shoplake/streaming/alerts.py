"""Streaming alert: tumbling windows per workflow with at least one failed job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.plans.operations import failure_windows


def failure_alert_stream(spark: SparkSession, jobs_dir: str, file_glob: str, schema, result_path: str,
                         checkpoint: str, minutes: int = 5, lateness: str = "7 days",
                         available_now: bool = True) -> StreamingQuery:
    """Stream the job-log files matching ``file_glob`` in ``jobs_dir`` and keep the table of
    failure windows at ``result_path`` current.

    Each micro-batch writes the windows that it changed to a folder of its own,
    which a repeated batch overwrites, so a restart from the checkpoint neither
    loses nor repeats a window. A job counts if it arrives up to ``lateness``
    after the newest one. Older windows are closed and leave the state.
    """
    jobs = (spark.readStream.schema(schema).option("pathGlobFilter", file_glob).parquet(jobs_dir)
            .withColumn("creation_time", F.col("creation_time").cast("timestamp"))
            .withWatermark("creation_time", lateness))
    windows = failure_windows(jobs, minutes)

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result_path}/batch={epoch}")

    writer = (windows.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def failure_alerts(spark: SparkSession, result_path: str) -> DataFrame:
    """Every failure window, as the last micro-batch that changed it wrote it."""
    written = spark.read.option("basePath", result_path).parquet(result_path)
    values = F.struct("window_end", "failed_jobs", "first_failure_at")
    return written.groupBy("workflow", "window_start").agg(F.max_by(values, "batch").alias("newest")).select("workflow", "window_start", "newest.*")
