"""Restated revenue, rejected values, daily summaries, JSON lines and alerts against hand-worked or plain results."""

import datetime as dt
import json
import os
from collections import defaultdict

from pyspark.sql import functions as F

from shoplake import jobs as reports
from shoplake.plans import gold, merge
from shoplake.plans.activity import active_customers, customers_in, daily_customers
from shoplake.plans.load_replies import load_replies, replies
from shoplake.plans.rejects import quarantine, rejected_values
from shoplake.plans.restatements import revenue_restatements
from shoplake.plans.warehouse import Warehouse
from shoplake.streaming.alerts import failure_alert_stream, failure_alerts

DAY = dt.date(2024, 1, 1)


def test_restatements_add_up_to_the_replayed_mart(spark, data_root):
    wh = Warehouse(spark, os.path.join(data_root, "sf0.001"))
    found = revenue_restatements(wh.stg_orders, wh.deltas("orders")).collect()
    revenue = lambda orders: {(r.summary_date, r.country): (r.gross_revenue or 0, r.order_count) for r in gold.mart_revenue_summary(orders).collect()}
    before, after = revenue(wh.stg_orders), revenue(merge.apply_all(merge.silver_orders_merge(), wh.stg_orders, wh.deltas("orders")))
    total, orders = defaultdict(int), defaultdict(int)
    for r in sorted(found, key=lambda r: r.file_number):
        total[r.month, r.country] += r.revenue_change
        orders[r.month, r.country] += r.orders_change
        assert r.revenue_after == before.get((r.month, r.country), (0, 0))[0] + total[r.month, r.country]
    assert found and len({(r.source_file, r.month, r.country) for r in found}) == len(found)
    for group in {*before, *after, *total}:
        old, new = before.get(group, (0, 0)), after.get(group, (0, 0))
        assert (old[0] + total[group], old[1] + orders[group]) == new, group


def test_rejected_values_by_hand(spark):
    columns = ["order_item_id", "order_id", "product_id", "quantity", "unit_price_at_purchase", "discount_applied", "line_total", "is_returned", "return_reason",
               "return_date", "source_file"]
    rows = [("1", "o", None, "3.5", "2.00", "", "x", "maybe", None, None, "a"), ("2", "o", None, "3.5", None, None, "1.00", "yes", None, None, "a"),
            (" \t", None, None, "2", "N/A", "0", "1", "0", None, None, "b")]
    feed = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    found = {tuple(r) for r in rejected_values(feed, "lines", "order_items", False).collect()}
    assert found == {("lines", "a", "quantity", "3.5", "unreadable", 2), ("lines", "a", "line_total", "x", "unreadable", 1), *(("lines", file, "is_returned", value, "unreadable", 1) for file, value in (("a", "maybe"), ("a", "yes"), ("b", "0"))),
                     ("lines", "b", "order_item_id", " \t", "missing key", 1), ("lines", "b", "order_id", None, "missing key", 1),
                     ("lines", "b", "unit_price_at_purchase", "N/A", "unreadable", 1)}
    [kept] = quarantine(feed, "lines", "order_items").collect()
    assert (kept.source_file, kept.reason) == ("b", "missing key: order_item_id, order_id") and json.loads(kept.row) == dict(zip(columns[:-1], rows[2]))


def test_active_customers_are_near_the_exact_counts(spark):
    rows = spark.range(60_000).select((F.col("id") * 7919 % 9000).cast("string").alias("customer_id"),
                                      F.date_add(F.lit(DAY), (F.xxhash64("id") % 40 + F.col("id") % 3 * 200).cast("int")).alias("order_date"))
    rows = rows.union(spark.createDataFrame([("x", None)], "customer_id string, order_date date"))
    exact = defaultdict(set)
    for r in rows.where("order_date IS NOT NULL").distinct().collect():
        exact[r.order_date].add(r.customer_id)
    days = daily_customers(rows)
    found = {(r.day, r.window_days): r.approx_customers for r in active_customers(days).collect()}
    assert found.keys() == {(day, n) for day in exact for n in (7, 30, 365)}
    for (day, n), approx in found.items():
        count = len(set().union(*(exact.get(day - dt.timedelta(i), ()) for i in range(n))))
        assert abs(approx - count) <= 0.05 * count
    ranges = spark.createDataFrame([(DAY, DAY + dt.timedelta(3), "a"), (dt.date(1999, 1, 1), dt.date(1999, 2, 1), "b")], "first_day date, last_day date, name string")
    assert [r.name for r in customers_in(days, ranges).collect()] == ["a"]


def test_reply_files_replace_the_table_and_keep_bad_lines(spark, tmp_path):
    """Replies are made up for the test."""
    folder, root = tmp_path / "landing", str(tmp_path / "table")
    folder.mkdir()
    assert load_replies(spark, str(folder), root).count() == 0 and replies(spark, root).count() == 0
    good = {"reply_id": 1, "prompt": "a\r\n\"b\" é", "raw_text": "{}", "generated_at": "2024-05-01 10:00:00.123456"}
    bad = [json.dumps(good)[:-1], json.dumps(good | {"generated_at": "unknown"}), json.dumps([good]), json.dumps(good) + " {}", "", '"text"', json.dumps(good | {"reply_id": "one"})]
    (folder / "a.json").write_text("\n".join([json.dumps(good), *bad, json.dumps({"reply_id": 2})]) + "\n")
    [counts] = load_replies(spark, str(folder), root).collect()
    assert tuple(counts) == ("a.json", len(bad) + 2, 2, len(bad), len(good["prompt"]) + 2)
    first, second = replies(spark, root).orderBy("reply_id").collect()
    assert (first.prompt, first.status, first.generated_at) == (good["prompt"], None, dt.datetime(2024, 5, 1, 10, 0, 0, 123456)) and second.prompt is None
    assert sorted(r.line for r in spark.read.parquet(f"{root}/rejected").collect()) == sorted(bad)


def test_alerts_count_late_jobs_and_forget_closed_windows(spark, tmp_path):
    jobs, checkpoint, result = tmp_path / "jobs", str(tmp_path / "checkpoint"), str(tmp_path / "result")
    schema = "workflow string, creation_time timestamp, error_result struct<reason:string>"

    def run(*times):
        rows = [("w", dt.datetime(2024, 1, day, 10, minute), ("failed",)) for day, minute in times]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(jobs))
        query = failure_alert_stream(spark, str(jobs), "*.parquet", spark.read.parquet(str(jobs)).schema, result, checkpoint, lateness="2 days")
        query.awaitTermination()
        found = {r.window_start.day: r.failed_jobs for r in failure_alerts(spark, result).collect()}
        return found, sum(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress[-1:])

    assert run((1, 1), (1, 2)) == ({1: 2}, 1)
    assert run((2, 1), (1, 3)) == ({1: 3, 2: 1}, 2)
    assert run((9, 1)) == ({1: 3, 2: 1, 9: 1}, 1)
    assert run((1, 4), (9, 2)) == ({1: 3, 2: 1, 9: 2}, 1)


def test_alerts_read_the_job_log_as_a_file_and_as_a_folder(spark, data_root, tmp_path):
    """The log's rows are the same, in one file or in three."""
    one = os.path.join(data_root, "sf0.001")
    spark.read.parquet(f"{one}/warehouse_jobs.parquet").repartition(3).write.parquet(f"{tmp_path}/warehouse_jobs.parquet")
    found = [sorted(reports.failure_alerts(spark, folder).collect()) for folder in (one, str(tmp_path))]
    assert found[0] and found[0] == found[1]
