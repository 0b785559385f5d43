"""Audited, replay-safe merges of late delta files into the warehouse tables.

Each delta file is one batch, keyed by target table and file name. A run takes
the files that have no COMPLETED audit row, orders them by arrival time and
name, folds them into the current snapshot in one pass (equal to applying
them one at a time), writes the rows of changed keys to a new snapshot and then
logs the batches COMPLETED with their counts. The newest COMPLETED audit
row names the current snapshot, so a crash before that row leaves the old
snapshot in force and a rerun applies the same files again from it; a file
is never applied twice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from shoplake.functions.clean import MONEY, blank_to_null, trim_all
from shoplake.operators.upsert import UpsertSpec, fold_changes
from shoplake.plans import gold, silver
from shoplake.sources.buckets import MOST_FOLDERS, bucket_of, read_buckets, read_index, write_buckets
from shoplake.sources.layouts import FEED_COLUMNS, FEED_KEYS
from shoplake.sources.tables import append_log, path_exists, read_log

AUDIT_SCHEMA = StructType([
    StructField("batch_id", StringType()),
    StructField("source_file", StringType()),
    StructField("entity", StringType()),
    StructField("status", StringType()),
    StructField("rows_merged", LongType()),
    StructField("rows_inserted", LongType()),
    StructField("rows_updated", LongType()),
    StructField("error_message", StringType()),
    StructField("started_at", TimestampType()),
    StructField("completed_at", TimestampType()),
    StructField("run_id", StringType()),
    StructField("target", StringType()),
    StructField("snapshot", StringType()),
    StructField("logged_at", TimestampType()),
])
# Columns of the published audit table; the target, snapshot folder and log time stay internal.
AUDIT_COLUMNS = [f.name for f in AUDIT_SCHEMA.fields if f.name not in ("target", "snapshot", "logged_at")]


@dataclass
class EntityMerge:
    """How delta rows of one entity are cleaned and folded into its target table."""

    entity: str
    spec: UpsertSpec
    # Cleaned change columns computed from a delta row's raw fields.
    fields: dict[str, Column]
    # Extra key columns a change row must carry (non-blank after trimming).
    required: list[str] = field(default_factory=list)
    # Layer of the target table, so that one state folder serves several tables of an entity.
    layer: str = "gold"

    @property
    def target(self) -> str:
        return f"{self.layer}.{self.entity}"


def _now(now) -> Column:
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def customers_merge(now=None, extra_columns: list[str] = ()) -> EntityMerge:
    """Patch names, contacts, place, segment (feed tier) and churn (feed account status); insert new customers."""
    f = silver.customer_fields()
    fields = {c: f[c] for c in ["first_name", "last_name", "email", "phone", "city", "country"]}
    fields["customer_segment"] = f["customer_segment"]
    fields["churn_risk"] = f["account_status"]
    fields["customer_name"] = F.concat(F.coalesce(f["first_name"], F.lit("")), F.lit(" "),
                                       F.coalesce(f["last_name"], F.lit("")))
    for c in extra_columns:
        fields[c] = F.col(c)
    spec = UpsertSpec(
        key="customer_id",
        patched=["first_name", "last_name", "email", "phone", "city", "country", "customer_segment", "churn_risk",
                 *extra_columns],
        kept=["customer_name"],
        insert_defaults={
            "customer_segment": F.lit(gold.SEGMENT_DEFAULT), "churn_risk": F.lit(gold.CHURN_DEFAULT),
            "order_count": F.lit(0), "total_lifetime_value": F.lit(0).cast(MONEY), "avg_order_value": F.lit(0.0),
            "updated_at": _now(now),
        },
    )
    return EntityMerge("customers", spec, fields)


def orders_merge(now=None) -> EntityMerge:
    """Patch status, total and shipping place; keep customer and date; insert new orders with placeholders."""
    f = silver.order_fields(strict_dates=False)
    fields = {c: f[c] for c in ["customer_id", "order_date", "status", "total_amount", "shipping_city",
                                "shipping_country"]}
    spec = UpsertSpec(
        key="order_id",
        patched=["status", "total_amount", "shipping_city", "shipping_country"],
        kept=["customer_id", "order_date"],
        insert_defaults={"item_count": F.lit(0), "avg_item_price": F.lit(0.0), "is_first_order": F.lit(False),
                         "updated_at": _now(now)},
    )
    return EntityMerge("orders", spec, fields, required=["customer_id"])


def silver_orders_merge(now=None) -> EntityMerge:
    """Replay into silver orders: patch status, money and shipping place; new orders keep their file."""
    f = silver.order_fields(strict_dates=False)
    fields = {c: f[c] for c in ["customer_id", "order_date", "status", "total_amount", "subtotal", "shipping_city",
                                "shipping_country"]}
    fields["source_file"] = F.col("source_file")
    spec = UpsertSpec(
        key="order_id",
        patched=["status", "total_amount", "subtotal", "shipping_city", "shipping_country"],
        kept=["customer_id", "order_date", "source_file"],
        insert_defaults={"updated_at": _now(now)},
    )
    return EntityMerge("orders", spec, fields, required=["customer_id"], layer="silver")


def order_items_merge(now=None) -> EntityMerge:
    """Overwrite every business column, even with NULL; new lines get no source file."""
    f = silver.order_item_fields()
    cols = ["order_id", "product_id", "quantity", "unit_price", "discount", "subtotal", "is_returned"]
    spec = UpsertSpec(key="order_item_id", overwritten=cols, insert_defaults={"updated_at": _now(now)})
    return EntityMerge("order_items", spec, {c: f[c] for c in cols}, required=["order_id"])


def products_merge(now=None) -> EntityMerge:
    """Overwrite attributes, recompute margin and stock flag; set the creation date only on insert."""
    f = silver.product_fields(strict_dates=False)
    cols = ["product_name", "category", "sub_category", "brand", "unit_price", "cost_price", "stock_quantity"]
    fields = {c: f[c] for c in cols}
    fields["created_at"] = f["created_at"]
    spec = UpsertSpec(
        key="product_id", overwritten=cols, kept=["created_at"],
        insert_defaults={"updated_at": _now(now)},
        derived={"margin_pct": gold.margin_pct(F.col("unit_price"), F.col("cost_price")),
                 "is_active": F.col("stock_quantity") > 0},
    )
    return EntityMerge("products", spec, fields)


def widen_table(target: DataFrame, source: DataFrame, exclude: list[str]) -> tuple[DataFrame, list[str]]:
    """Append, as STRING, each source column the target lacks (names starting with ``_`` and ``exclude`` skipped)."""
    added = [c for c in source.columns if c not in target.columns and not c.startswith("_") and c not in exclude]
    return target.withColumns({c: F.lit(None).cast("string") for c in added}), added


def change_rows(deltas: DataFrame, m: EntityMerge) -> DataFrame:
    """Cleaned change rows: the first landing of each file, valid keys, one row per key and file.

    Within a file the greatest row by the raw columns in layout order wins,
    NULL lowest; ``_order`` sorts files by first arrival, then name.
    """
    key = FEED_KEYS[m.entity]
    first_landing = deltas.groupBy("source_file").agg(F.min("landed_at").alias("_first_landed"))
    rows = deltas.join(first_landing, "source_file").where(F.col("landed_at") == F.col("_first_landed"))
    cond = blank_to_null(F.col(key)).isNotNull()
    for c in m.required:
        cond = cond & blank_to_null(F.col(c)).isNotNull()
    rows = rows.where(cond)
    raw_cols = [c for c in FEED_COLUMNS[m.entity] if c in rows.columns]
    extra = [c for c in rows.columns if c not in raw_cols and c not in ("source_file", "landed_at", "_first_landed")]
    best = F.max(F.struct(*raw_cols, *extra)).alias("_best")
    deduped = rows.groupBy("source_file", "landed_at", trim_all(F.col(key)).alias("_key")).agg(best)
    flat = deduped.select("source_file", "landed_at", "_key", "_best.*")
    return flat.select(
        F.col("_key").alias(m.spec.key),
        F.struct(F.col("landed_at").alias("landed_at"), F.col("source_file").alias("file")).alias("_order"),
        *[expr.alias(name) for name, expr in m.fields.items()],
    )


@dataclass
class MergeState:
    """Where an entity's snapshots and the shared audit log live.

    ``buckets`` parts the keys of new tables; a merge now and then rewrites
    whole buckets, so about one for each gigabyte suits.
    """

    root: str
    buckets: int = 32

    @property
    def audit_path(self) -> str:
        return f"{self.root}/batch_audit_log"

    def snapshot_path(self, target: str, run_id: str) -> str:
        return f"{self.root}/snapshots/{target}/{run_id}"


def final_audit(spark: SparkSession, state: MergeState) -> DataFrame:
    """The latest row per batch of the audit log."""
    log = read_log(spark, state.audit_path, AUDIT_SCHEMA)
    # Rows are ranked by the wall-clock time they were logged, so the report
    # clock (which may be fixed for reproducible reruns) never decides.
    best = log.groupBy("batch_id").agg(
        F.max(F.struct(F.col("logged_at").alias("_r"), *AUDIT_SCHEMA.fieldNames())).alias("_b"))
    return best.select(*[F.col(f"_b.{c}").alias(c) for c in AUDIT_SCHEMA.fieldNames()])


def current_snapshot(spark: SparkSession, state: MergeState, target: str) -> str | None:
    """Folder of the snapshot named by the target's newest COMPLETED batch, or of the base that ``store_base`` wrote, if any."""
    done = final_audit(spark, state).where((F.col("target") == target) & (F.col("status") == "COMPLETED"))
    row = done.orderBy(F.col("logged_at").desc()).select("snapshot").limit(1).collect()
    if row:
        return row[0]["snapshot"]
    base = state.snapshot_path(target, "base")
    return base if path_exists(spark, f"{base}/_index") else None


def store_base(spark: SparkSession, m: EntityMerge, base: DataFrame, state: MergeState) -> None:
    """Write the target as it is before any delta, once."""
    if not current_snapshot(spark, state, m.target):
        write_buckets(base.withColumn("_inserted_by", F.lit(None).cast("string")), m.spec.key, state.snapshot_path(m.target, "base"), state.buckets)


def read_snapshot(spark: SparkSession, path: str, buckets: list[int] | None = None) -> DataFrame:
    """A merged table, or some of its buckets, without the column that names the file behind each new key."""
    return read_buckets(spark, path, buckets).drop("_inserted_by")


def apply_all(m: EntityMerge, base: DataFrame, deltas: DataFrame) -> DataFrame:
    """``base`` after every delta file, whatever has been merged or logged elsewhere."""
    return fold_changes(base, change_rows(deltas, m), m.spec).drop("_inserted_by")


def batch_id(target: str, source_file: str) -> str:
    return str(uuid.uuid5(uuid.NAMESPACE_URL, f"batch:{target}:{source_file}"))


def merge_deltas(spark: SparkSession, m: EntityMerge, base: DataFrame, deltas: DataFrame, state: MergeState,
                 now: dt.datetime | None = None, run_id: str | None = None,
                 widen_from: DataFrame | None = None) -> DataFrame:
    """Apply every pending delta file of one entity to its current snapshot, with audit rows.

    ``base`` is the target before any delta (used until a snapshot exists).
    ``deltas`` has the feed layout plus ``source_file`` and ``landed_at``.
    Returns the current snapshot after the run, read back from storage.
    """
    run_id = run_id or uuid.uuid4().hex
    audit = final_audit(spark, state)
    completed = audit.where((F.col("target") == m.target) & (F.col("status") == "COMPLETED")).select("source_file")
    pending = deltas.join(completed, "source_file", "left_anti")

    # Pending file names drive the audit rows; a run touches a bounded number of files.
    files = [r["source_file"] for r in pending.select("source_file").distinct().orderBy("source_file").collect()]
    snap = current_snapshot(spark, state, m.target)

    def current(buckets: list[int] | None = None) -> DataFrame:
        table = read_snapshot(spark, snap, buckets) if snap else base
        return widen_table(table, widen_from, FEED_COLUMNS[m.entity] + ["source_file", "landed_at"])[0] if widen_from is not None else table

    if not files:
        return current()

    started = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    ids = {f: batch_id(m.target, f) for f in files}

    def log(status: str, counts: DataFrame | None = None, error: str | None = None, snapshot: str | None = None):
        wall = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        stamp = now or wall
        rows = spark.createDataFrame(
            [(ids[f], f, m.entity, status, None, None, None, error, started,
              None if status == "RUNNING" else stamp, run_id, m.target, snapshot, wall) for f in files], AUDIT_SCHEMA)
        if counts is not None:
            rows = rows.drop("rows_merged", "rows_inserted", "rows_updated").join(counts, "source_file", "left")
            # A file without a valid row merged nothing.
            rows = rows.fillna(0, ["rows_merged", "rows_inserted", "rows_updated"]).select(*AUDIT_SCHEMA.fieldNames())
        append_log(rows, state.audit_path, "started_at")

    log("RUNNING")
    try:
        # Both are counted as written, so neither the feeds nor the fold are computed again.
        changes, out = f"{state.root}/changes/{m.target}/{run_id}", state.snapshot_path(m.target, run_id)
        change_rows(pending, m).write.parquet(changes)
        changed, key = spark.read.parquet(changes), m.spec.key
        if snap:
            index = read_index(spark, snap)
            touched = [r[0] for r in changed.select(bucket_of(key, index.buckets)).distinct().collect()]
            known, few = current(touched), all(len(index.places.get(b, [])) < MOST_FOLDERS for b in touched)
            if few:
                known = known.join(changed.select(key), key, "left_semi")
            write_buckets(fold_changes(known, changed, m.spec), key, out, index.buckets, snap, changes_only=few)
        else:
            write_buckets(fold_changes(current(), changed, m.spec), key, out, state.buckets)
        merged = changed.groupBy(F.col("_order.file").alias("source_file")).agg(F.count("*").alias("rows_merged"))
        written = spark.read.schema("_inserted_by string").parquet(f"{out}/rows")
        inserted = (written.where("_inserted_by IS NOT NULL").groupBy(F.col("_inserted_by").alias("source_file"))
                    .agg(F.count("*").alias("rows_inserted")))
        counts = merged.join(inserted, "source_file", "left").fillna(0, ["rows_inserted"]).withColumn(
            "rows_updated", F.col("rows_merged") - F.col("rows_inserted"))
        log("COMPLETED", counts=counts, snapshot=out)
    except Exception as exc:
        log("ERROR", error=f"{type(exc).__name__}: {exc}")
        raise
    return read_snapshot(spark, out)


def batch_audit_log(spark: SparkSession, state: MergeState) -> DataFrame:
    """One row per batch with its final status and counts."""
    return final_audit(spark, state).select(*AUDIT_COLUMNS)


def silver_customers_merge(now=None, extra_columns: list[str] = ()) -> EntityMerge:
    """Replay into silver customers: patch cleaned fields; new customers keep their file."""
    f = silver.customer_fields()
    cols = ["first_name", "last_name", "email", "phone", "city", "country", "customer_segment", "account_status"]
    fields = {c: f[c] for c in cols}
    fields["created_date"] = f["created_date"]
    fields["source_file"] = F.col("source_file")
    for c in extra_columns:
        fields[c] = F.col(c)
    spec = UpsertSpec(key="customer_id", patched=cols + list(extra_columns), kept=["created_date", "source_file"],
                      insert_defaults={"updated_at": _now(now)})
    return EntityMerge("customers", spec, fields, layer="silver")


def silver_products_merge(now=None) -> EntityMerge:
    """Replay into silver products: overwrite attributes; new products keep their file and creation date."""
    f = silver.product_fields(strict_dates=False)
    cols = ["product_name", "category", "sub_category", "brand", "unit_price", "cost_price", "stock_quantity"]
    fields = {c: f[c] for c in cols}
    fields["created_at"] = f["created_at"]
    fields["source_file"] = F.col("source_file")
    spec = UpsertSpec(key="product_id", overwritten=cols, kept=["created_at", "source_file"],
                      insert_defaults={"updated_at": _now(now)})
    return EntityMerge("products", spec, fields, layer="silver")
