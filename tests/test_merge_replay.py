"""Audited merges: one audit row per file, counts that add up, and replays that change nothing."""

import os

from pyspark.sql import functions as F

from shoplake.plans import merge
from shoplake.plans.warehouse import Warehouse


def test_replay_applies_no_file_twice(spark, data_root, tmp_path):
    wh = Warehouse(spark, os.path.join(data_root, "sf0.001"))
    state = merge.MergeState(str(tmp_path / "state"))
    spec = merge.orders_merge(wh.now)
    deltas = wh.deltas("orders")
    first = merge.merge_deltas(spark, spec, wh.fct_orders, deltas, state, wh.now)
    first_rows = sorted(first.collect())
    audit = merge.batch_audit_log(spark, state)
    files = deltas.select("source_file").distinct().count()
    assert audit.count() == files
    assert audit.where(F.col("status") != "COMPLETED").count() == 0
    assert audit.where(F.col("rows_merged") != F.col("rows_inserted") + F.col("rows_updated")).count() == 0

    again = merge.merge_deltas(spark, spec, wh.fct_orders, deltas, state, wh.now)
    assert sorted(again.collect()) == first_rows
    log = spark.read.parquet(state.audit_path)
    assert log.where(F.col("status") == "COMPLETED").count() == files
    assert first.select("order_id").distinct().count() == first.count()


def test_one_state_folder_serves_a_silver_replay_and_a_gold_merge(spark, data_root, tmp_path):
    wh = Warehouse(spark, os.path.join(data_root, "sf0.001"))
    state, deltas = merge.MergeState(str(tmp_path / "state")), wh.deltas("orders")
    silver = merge.merge_deltas(spark, merge.silver_orders_merge(wh.now), wh.stg_orders, deltas, state, wh.now)
    fact = merge.merge_deltas(spark, merge.orders_merge(wh.now), wh.fct_orders, deltas, state, wh.now)
    assert "subtotal" in silver.columns and "is_first_order" in fact.columns
    assert merge.batch_audit_log(spark, state).count() == 2 * deltas.select("source_file").distinct().count()


def test_failed_and_empty_files_are_logged_in_full(spark, data_root, tmp_path):
    wh = Warehouse(spark, os.path.join(data_root, "sf0.001"))
    state, deltas = merge.MergeState(str(tmp_path / "state")), wh.deltas("orders")
    # Made up for the test: a file whose only row has no key.
    nameless = deltas.limit(1).withColumns({"order_id": F.lit(" "), "source_file": F.lit("empty_orders_delta.csv")})
    message = "no such price " * 200
    broken = wh.fct_orders.withColumn("status", F.raise_error(F.lit(message)).cast("string"))
    try:
        merge.merge_deltas(spark, merge.orders_merge(wh.now), broken, nameless, state, wh.now)
    except Exception:
        pass
    failed = merge.batch_audit_log(spark, state).first()
    assert failed.status == "ERROR" and message in failed.error_message
    merge.merge_deltas(spark, merge.orders_merge(wh.now), wh.fct_orders, nameless, state, wh.now)
    done = merge.batch_audit_log(spark, state).first()
    assert (done.status, done.rows_merged, done.rows_inserted, done.rows_updated) == ("COMPLETED", 0, 0, 0)
