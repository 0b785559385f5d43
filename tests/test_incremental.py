"""Tables kept current by late files against a full rebuild."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplake.plans import merge
from shoplake.plans.warehouse import Warehouse
from shoplake.sources.buckets import changes_between, read_buckets, read_index, replace_rows, write_buckets
from tests.compare import normalise


def test_untouched_buckets_keep_their_files(spark, tmp_path):
    rows = spark.range(400).select(F.col("id").cast("string").alias("k"), F.lit(1).alias("n"))
    write_buckets(rows, "k", f"{tmp_path}/1", 16)
    keys = spark.createDataFrame([("7",), ("new",)], "k string")
    replace_rows(spark, "k", f"{tmp_path}/2", f"{tmp_path}/1", keys, keys.select("k", F.lit(2).alias("n")))
    old, new = (read_index(spark, f"{tmp_path}/{v}").places for v in (1, 2))
    assert len(old) == len(new) == 16 and 1 <= sum(old[b] != new[b] for b in old) <= 2
    assert {r.k: r.n for r in read_buckets(spark, f"{tmp_path}/2").collect()} == {str(i): 1 for i in range(400)} | {"7": 2, "new": 2}
    changed = {r.k: (r.old and r.old.n, r.new.n) for r in changes_between(spark, f"{tmp_path}/1", f"{tmp_path}/2", "k", ["n"]).collect()}
    assert changed == {"7": (1, 2), "new": (None, 2)}
    write_buckets(rows.where("k = 'none'"), "k", f"{tmp_path}/3", 4)
    assert read_buckets(spark, f"{tmp_path}/3").count() == 0


def test_small_merges_write_changed_rows_only(spark, data_root, tmp_path, monkeypatch):
    """One late file after the other, up to buckets being written whole again, gives what all files give at once."""
    monkeypatch.setattr(merge, "MOST_FOLDERS", 3)
    wh = Warehouse(spark, os.path.join(data_root, "sf0.001"))
    state, rules, orders = merge.MergeState(str(tmp_path / "state"), 2), merge.orders_merge(), wh.fct_orders.count()
    merge.store_base(spark, rules, wh.fct_orders, state)
    deltas = wh.deltas("orders").where("trim(order_id) <> '' AND trim(customer_id) <> ''").withColumn("part", F.ntile(4).over(Window.orderBy("order_id")))
    deltas = deltas.withColumn("source_file", F.format_string("%02d_%s", "part", "source_file")).drop("part").localCheckpoint()
    written = []
    for part in range(1, 5):
        one = deltas.where(F.col("source_file").startswith(f"{part:02d}_"))
        merged = merge.merge_deltas(spark, rules, None, one, state)
        written.append(spark.read.parquet(f"{merge.current_snapshot(spark, state, rules.target)}/rows").count())
    assert max(written[:2]) < orders / 2 <= written[2]
    drop = lambda table: table.drop("updated_at").collect()
    assert normalise(drop(merged)) == normalise(drop(merge.apply_all(rules, wh.fct_orders, deltas)))


def test_a_merge_writes_changed_buckets_only(spark, data_root, tmp_path):
    wh = Warehouse(spark, os.path.join(data_root, "sf0.001"))
    state, rules = merge.MergeState(str(tmp_path / "state"), 64), merge.orders_merge()
    merge.store_base(spark, rules, wh.fct_orders, state)
    before = read_index(spark, merge.current_snapshot(spark, state, rules.target)).places
    one = wh.deltas("orders").where("trim(order_id) <> '' AND trim(customer_id) <> ''").limit(1)
    merged = merge.merge_deltas(spark, rules, None, one, state)
    after = read_index(spark, merge.current_snapshot(spark, state, rules.target)).places
    assert sum(before.get(b) != after[b] for b in after) == 1
    drop = lambda table: table.drop("updated_at").collect()
    assert normalise(drop(merged)) == normalise(drop(merge.apply_all(rules, wh.fct_orders, one)))
