"""Operations reporting over the warehouse's job log and the merge audit log.

The job log is a table of jobs with nested destination and error structs.
Pipeline rows, audit rows and assertion rows share one 13-column layout so
the operations dashboard reads a single table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.operators.measures import ranked_top, ratio

PIPELINE_ACCOUNT = "etl-runner@warehouse.example.invalid"
REPORT_NOW = dt.datetime(2025, 2, 1, 0, 0, 0)
# Hours after which an entity without a successful job is stale.
FRESHNESS_HOURS = 26
# Mean daily job duration above which the day is flagged.
DURATION_LIMIT_SECS = 120

OPS_COLUMNS = ["run_date", "run_ts", "entity", "status", "source_file", "rows_merged", "rows_inserted",
               "rows_updated", "error_message", "duration_secs", "run_id", "started_at", "completed_at"]


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp")


def whole_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated; NULL when either is NULL."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.when(micros >= 0, F.floor(micros / 1_000_000)).otherwise(F.ceil(micros / 1_000_000)).cast("bigint")


def run_ts(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm")


def job_history(jobs: DataFrame, principal: str = PIPELINE_ACCOUNT, now=REPORT_NOW, days: int = 90) -> DataFrame:
    """The pipeline account's recent write jobs as operations-report rows."""
    st = F.col("statement_type")
    rows_for = lambda kind: F.when(st == kind, F.col("total_rows_affected")).otherwise(F.lit(0)).cast("bigint")
    kept = jobs.where(
        (F.col("user_email") == principal)
        & (F.col("start_time") >= _ts(now) - F.expr(f"INTERVAL {int(days)} DAYS"))
        & F.col("destination_table.dataset_id").isNotNull()
        & ~st.isin("SELECT", "SCRIPT")
    )
    status = (F.when(F.col("error_result").isNotNull(), F.lit("ERROR"))
              .when(F.col("state") == "DONE", F.lit("COMPLETED")).otherwise(F.col("state")))
    return kept.select(
        F.to_date("start_time").alias("run_date"),
        run_ts(F.col("start_time")).alias("run_ts"),
        F.coalesce(F.col("destination_table.table_id"), st).alias("entity"),
        status.alias("status"),
        F.lit(None).cast("string").alias("source_file"),
        rows_for("MERGE").alias("rows_merged"),
        rows_for("INSERT").alias("rows_inserted"),
        rows_for("UPDATE").alias("rows_updated"),
        F.col("error_result.message").alias("error_message"),
        whole_seconds(F.col("start_time"), F.col("end_time")).alias("duration_secs"),
        F.col("job_id").alias("run_id"),
        F.col("start_time").alias("started_at"),
        F.col("end_time").alias("completed_at"),
    )


def audit_rows(final_audit: DataFrame) -> DataFrame:
    """Final audit-log rows in the operations layout; NULL counts read as 0."""
    return final_audit.select(
        F.to_date("started_at").alias("run_date"),
        run_ts(F.col("started_at")).alias("run_ts"),
        "entity", "status", "source_file",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows_merged", "rows_inserted",
                                                                            "rows_updated")],
        "error_message",
        whole_seconds(F.col("started_at"), F.col("completed_at")).alias("duration_secs"),
        "run_id", "started_at", "completed_at",
    )


def rpt_cto_dashboard(history: DataFrame, final_audit: DataFrame, assertions: DataFrame | None = None) -> DataFrame:
    """Pipeline jobs, merge audit rows and assertion results, if given, in one table, newest first."""
    runs = history.select(*OPS_COLUMNS).unionByName(audit_rows(final_audit).select(*OPS_COLUMNS))
    checks = runs.limit(0) if assertions is None else assertions.select(*[F.lit(None).cast("string").alias(c) if c == "source_file" else F.col(c)
                                 for c in OPS_COLUMNS])
    return runs.unionByName(checks).orderBy(F.col("started_at").desc_nulls_last())


def freshness_sla(history: DataFrame, now=REPORT_NOW, hours: float = FRESHNESS_HOURS) -> DataFrame:
    """Last successful job per entity, its age in hours and whether the freshness limit is breached."""
    agg = history.groupBy("entity").agg(
        F.max(F.when(F.col("status") == "COMPLETED", F.col("completed_at"))).alias("last_success_at"))
    age = (F.unix_micros(_ts(now)) - F.unix_micros(F.col("last_success_at"))) / F.lit(3_600_000_000.0)
    return agg.select("entity", "last_success_at", age.alias("age_hours"),
                      F.coalesce(age > F.lit(hours), F.lit(True)).alias("breached"))


def missed_refresh_windows(jobs: DataFrame, start="2024-11-01 00:00:00", end="2025-02-01 00:00:00") -> DataFrame:
    """24-hour windows from ``start`` in which a workflow had no successful job.

    Each workflow's windows come from exploding a day sequence; successes
    are keyed to their window and removed with an anti join.
    """
    s, e = _ts(start), _ts(end)
    workflows = jobs.where(F.col("workflow").isNotNull()).select("workflow").distinct()
    last = e - F.expr("INTERVAL 1 MICROSECOND")
    windows = workflows.select("workflow", F.explode(
        F.sequence(s, last, F.expr("INTERVAL 1 DAY"))).alias("window_start"))
    day = F.lit(86_400_000_000)
    ok = jobs.where((F.col("state") == "DONE") & F.col("error_result").isNull() & F.col("workflow").isNotNull()
                    & (F.col("end_time") >= s) & (F.col("end_time") < e))
    hits = ok.select("workflow", F.timestamp_micros(
        F.unix_micros(s) + F.floor((F.unix_micros("end_time") - F.unix_micros(s)) / day) * day).alias("window_start")
    ).distinct()
    missed = windows.join(hits, ["workflow", "window_start"], "left_anti")
    return missed.select("workflow", "window_start",
                         (F.col("window_start") + F.expr("INTERVAL 1 DAY")).alias("window_end"))


def platform_usage(jobs: DataFrame, today: str = "2025-02-01", days: int = 30) -> DataFrame:
    """Daily job volume, the share whose SQL calls the AI functions, and mean run time."""
    day = F.to_date("creation_time")
    t = F.lit(today).cast("date")
    rows = jobs.where((day >= F.date_sub(t, days)) & (day <= F.date_sub(t, 1)))
    secs = (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1_000_000.0)
    agg = rows.groupBy(day.alias("usage_date")).agg(
        F.count(F.lit(1)).alias("queries"),
        F.count_if(F.coalesce(F.col("query").contains("ai."), F.lit(False))).alias("ai_queries"),
        F.avg(F.when(F.col("end_time").isNotNull(), secs)).alias("mean_runtime_secs"),
    )
    return agg.select("usage_date", F.col("queries").cast("bigint").alias("queries"),
                      F.col("ai_queries").cast("bigint").alias("ai_queries"),
                      ratio(F.col("ai_queries"), F.col("queries")).alias("ai_share"),
                      F.col("mean_runtime_secs").cast("double").alias("mean_runtime_secs"))


def failure_windows(jobs: DataFrame, minutes: int = 5) -> DataFrame:
    """Tumbling windows (aligned to midnight UTC) per workflow with at least one failed job."""
    failed = jobs.where(F.col("error_result").isNotNull() & F.col("workflow").isNotNull())
    return failed.groupBy("workflow", F.window("creation_time", f"{minutes} minutes").alias("w")).agg(
        F.count(F.lit(1)).cast("bigint").alias("failed_jobs"),
        F.min("creation_time").alias("first_failure_at"),
    ).select("workflow", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "failed_jobs", "first_failure_at")


# Operations dashboard tiles ----------------------------------------------------

OPS_START = "2025-01-02"
OPS_END = "2025-01-31"


def ops_rows(ops: DataFrame, start=OPS_START, end=OPS_END) -> DataFrame:
    """Pipeline rows of the operations report (no assertion rows) within a run-date range."""
    return ops.where(~F.col("entity").startswith("ASSERTION: ")
                     & F.col("run_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def ops_health_scorecard(ops: DataFrame, start=OPS_START, end=OPS_END) -> DataFrame:
    """Runs, completed share, error count and rows merged."""
    agg = ops_rows(ops, start, end).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "COMPLETED").alias("_done"),
        F.count_if(F.col("status") == "ERROR").alias("error_count"),
        F.sum("rows_merged").alias("rows_merged"),
    )
    return agg.select(F.col("runs").cast("bigint").alias("runs"), ratio(F.col("_done"), F.col("runs"))
                      .alias("completed_share"), F.col("error_count").cast("bigint").alias("error_count"),
                      F.coalesce(F.col("rows_merged"), F.lit(0)).cast("bigint").alias("rows_merged"))


def runs_by_status(ops: DataFrame, start=OPS_START, end=OPS_END) -> DataFrame:
    """Run counts per run date and status."""
    return ops_rows(ops, start, end).groupBy("run_date", "status").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"))


def rows_by_entity(ops: DataFrame, start=OPS_START, end=OPS_END) -> DataFrame:
    """Rows merged and runs per entity."""
    return ops_rows(ops, start, end).groupBy("entity").agg(
        F.coalesce(F.sum("rows_merged"), F.lit(0)).cast("bigint").alias("rows_merged"),
        F.count(F.lit(1)).cast("bigint").alias("runs"))


def duration_trend(ops: DataFrame, limit: float = DURATION_LIMIT_SECS, start=OPS_START, end=OPS_END) -> DataFrame:
    """Mean job duration per day, flagged above ``limit`` seconds."""
    agg = ops_rows(ops, start, end).groupBy("run_date").agg(
        F.avg("duration_secs").cast("double").alias("avg_duration_secs"),
        F.count(F.lit(1)).cast("bigint").alias("runs"))
    return agg.select("run_date", "avg_duration_secs", "runs",
                      F.coalesce(F.col("avg_duration_secs") > F.lit(limit), F.lit(False)).alias("over_limit"))


def recent_runs(ops: DataFrame, today: str = "2025-02-01", days: int = 7, k: int = 50,
                start=OPS_START, end=OPS_END) -> DataFrame:
    """The newest runs of the last ``days`` days with counts, duration and error."""
    rows = ops_rows(ops, start, end).where(F.col("run_date") >= F.date_sub(F.lit(today).cast("date"), days))
    top = ranked_top(rows, [F.col("started_at").desc_nulls_last(), F.col("run_id").asc()], k)
    return top.select("rank", "run_id", "run_ts", "entity", "status", "rows_merged", "rows_inserted",
                      "rows_updated", "duration_secs", "error_message")


def quality_scorecard(assertions: DataFrame) -> DataFrame:
    """Checks run, pass rate, total violations and the failing checks of the current assertion run."""
    agg = assertions.agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("status") == "COMPLETED").alias("passed"),
        F.sum("rows_merged").alias("violations"),
        F.sort_array(F.collect_list(F.when(F.col("status") == "ERROR", F.col("entity")))).alias("_failing"),
    )
    return agg.select(F.col("checks").cast("bigint").alias("checks"), F.col("passed").cast("bigint").alias("passed"),
                      ratio(F.col("passed"), F.col("checks")).alias("pass_rate"),
                      F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"),
                      F.array_join("_failing", ", ").alias("failing_checks"))
