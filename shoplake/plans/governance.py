"""Governance: column policy tags, tag coverage, schema drift and conforming legacy feeds.

The column registry is a small, fixed-size metadata table (one row per
governed column). Jobs here read it to shape plans: which columns an
extract keeps, which renames apply. Data itself never leaves Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.sources.layouts import DELTA_TABLES, SILVER_TABLES

# Policy tags and the parent tag whose grant covers all of them.
POLICY_TAGS = ("PII", "FINANCIAL", "INTERNAL")
PARENT_TAG = "SENSITIVE"
# Spark types of the registry's data types.
REGISTRY_TYPES = {"STRING": "string", "NUMERIC": "decimal(38,9)", "INT64": "bigint", "DATE": "date",
                  "BOOL": "boolean"}
# Columns that delta tables add to the feed layout and that are not feed columns.
LANDING_COLUMNS = ("source_file", "landed_at")


def _now(now) -> Column:
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def registry_entries(registry: DataFrame, table: str) -> list:
    """Registry rows of one table, ordered by version and ordinal (a bounded metadata read)."""
    return (registry.where(F.col("table_name") == table)
            .select("column_name", "ordinal", "schema_version", "data_type", "is_nullable", "policy_tag",
                    "legacy_name").distinct()
            .orderBy("schema_version", "ordinal").collect())


def granted_tags(granted: set[str]) -> set[str]:
    tags = set(granted)
    if PARENT_TAG in tags:
        tags |= set(POLICY_TAGS)
    return tags


def apply_column_policy(df: DataFrame, table: str, registry: DataFrame, granted: set[str]) -> DataFrame:
    """Keep columns whose policy tag is granted (or that have none), tagging each kept column's metadata."""
    tags = {r["column_name"]: r["policy_tag"] for r in registry_entries(registry, table)}
    allowed = granted_tags(granted)
    kept = []
    for c in df.columns:
        tag = tags.get(c)
        if tag is not None and tag not in allowed:
            continue
        kept.append(F.col(c).alias(c, metadata={"policy_tag": tag}) if tag else F.col(c))
    return df.select(*kept)


def tag_coverage(registry: DataFrame) -> DataFrame:
    """Share of registered columns per layer that carry a policy tag."""
    cols = registry.groupBy("layer", "table_name", "column_name").agg(
        F.max(F.col("policy_tag").isNotNull()).alias("_tagged"))
    agg = cols.groupBy("layer").agg(F.count(F.lit(1)).alias("columns"), F.count_if("_tagged").alias("tagged"))
    return agg.select("layer", F.col("columns").cast("bigint").alias("columns"),
                      F.col("tagged").cast("bigint").alias("tagged"),
                      F.try_divide(F.col("tagged").cast("double"), F.col("columns").cast("double")).alias("coverage"))


def schema_drift(spark: SparkSession, deltas: dict[str, DataFrame], registry: DataFrame, now=None,
                 handled_by: str = "schema_drift") -> DataFrame:
    """Columns delivered by delta feeds but not registered (NEW_COLUMN), and registered but not delivered
    (COLUMN_REMOVED). Feed columns are untyped text, so no type changes are reported."""
    observed = [(SILVER_TABLES[entity], c) for entity, df in deltas.items()
                for c in df.columns if c not in LANDING_COLUMNS]
    seen = spark.createDataFrame(observed, "table_name string, column_name string").withColumn("_o", F.lit(True))
    tables = [SILVER_TABLES[e] for e in deltas]
    known = (registry.where(F.col("table_name").isin(tables)).select("table_name", "column_name").distinct()
             .withColumn("_r", F.lit(True)))
    both = seen.join(known, ["table_name", "column_name"], "full")
    change = F.when(F.col("_r").isNull(), F.lit("NEW_COLUMN")).when(F.col("_o").isNull(), F.lit("COLUMN_REMOVED"))
    drift = both.select("table_name", "column_name", change.alias("change_type")).where(F.col("change_type").isNotNull())
    return drift.select(
        F.sha2(F.concat_ws("|", "table_name", "column_name", "change_type"), 256).alias("event_id"),
        "table_name", "column_name", "change_type",
        F.lit(None).cast("string").alias("old_value"), F.lit(None).cast("string").alias("new_value"),
        _now(now).alias("detected_at"), F.lit(handled_by).alias("handled_by"),
    )


def conform_columns(df: DataFrame, table: str, registry: DataFrame, version: int | None = None) -> DataFrame:
    """Rename legacy columns to their registered names and align to one registered version.

    The output has the version's columns in ordinal order, cast to their
    registered types; registered columns the input lacks are typed NULLs and
    unregistered input columns are dropped. ``version`` defaults to the
    newest registered version.
    """
    entries = registry_entries(registry, table)
    if version is None:
        version = max(r["schema_version"] for r in entries)
    renames = {r["legacy_name"]: r["column_name"] for r in entries if r["legacy_name"]}
    present = df.withColumnsRenamed({k: v for k, v in renames.items() if k in df.columns and v not in df.columns})
    target = sorted({r["column_name"]: r for r in entries if r["schema_version"] <= version}.values(),
                    key=lambda r: (r["ordinal"], r["column_name"]))
    cols = []
    for r in target:
        spark_type = REGISTRY_TYPES.get(r["data_type"], "string")
        src = F.col(r["column_name"]) if r["column_name"] in present.columns else F.lit(None)
        cols.append(src.cast(spark_type).alias(r["column_name"]))
    return present.select(*cols)


def conform_feeds(frames: list[DataFrame], table: str, registry: DataFrame, version: int | None = None) -> DataFrame:
    """Conform frames of mixed vintage and stack them by name."""
    out = None
    for f in frames:
        c = conform_columns(f, table, registry, version)
        out = c if out is None else out.unionByName(c)
    return out


__all__ = ["apply_column_policy", "tag_coverage", "schema_drift", "conform_columns", "conform_feeds",
           "DELTA_TABLES"]
