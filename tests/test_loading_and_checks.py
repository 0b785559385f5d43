"""CSV feeds survive loading, key checks count what breaks them, and a retry replaces only failed replies."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shoplake.plans import enrich
from shoplake.plans.checked_refresh import compare_tables, current_table, key_checks, refresh_tables
from shoplake.plans.warehouse import Warehouse


def test_refresh_replaces_tables_and_keeps_tags(spark, data_root, tmp_path):
    wh, root = Warehouse(spark, os.path.join(data_root, "sf0.001")), str(tmp_path / "warehouse")
    written = refresh_tables(wh, root, "one")
    checks = {(r.table_name, r.check_name): r for r in key_checks(written).collect()}
    assert len(checks) == 15 and all(r.violations == 0 for (_, name), r in checks.items() if name == "uniqueKey")
    assert checks["stg_orders", "nonNull"].violations == written["stg_orders"].where("order_id IS NULL OR customer_id IS NULL OR order_date IS NULL").count()
    assert current_table(spark, root, "dim_customers").schema["email"].metadata == {"policy_tag": "PII"}
    assert any("summary_date=" in f for f in written["mart_revenue_summary"].inputFiles())
    drift = spark.read.parquet(f"{root}/schema_change_log").count()
    refresh_tables(wh, root, "two")
    assert drift > 0 and spark.read.parquet(f"{root}/schema_change_log").count() == 2 * drift
    assert all("/two/" in f for f in current_table(spark, root, "fct_orders").inputFiles())


def test_checks_count_violations(spark):
    products = spark.createDataFrame([("p1", "a"), ("p1", None), ("p1", ""), ("p2", "b"), (None, "c"), (None, "d")], "product_id string, product_name string")
    assert {tuple(r) for r in key_checks({"dim_products": products}).collect()} == {("dim_products", "uniqueKey", 6, 1), ("dim_products", "nonNull", 6, 3)}
    assert {tuple(r)[2:] for r in key_checks({"dim_products": products.limit(0)}).collect()} == {(0, 0)}


def test_comparison_finds_restated_rows(spark):
    customers = lambda rows: spark.createDataFrame(rows, "customer_id string, order_count int, total_lifetime_value int, customer_segment string, churn_risk string")
    orders = spark.createDataFrame([("o1", 1, True)], "order_id string, item_count int, is_first_order boolean")
    products = spark.createDataFrame([("p1", True)], "product_id string, is_active boolean")
    new = customers([("a", 1, 5, None, "x"), ("b", 2, 5, "s", "x"), ("c", 1, 1, "s", "x")])
    old = customers([("a", 1, 5, None, "x"), ("b", 1, 5, "s", "x"), ("d", 1, 1, "s", "x"), ("e", 1, 1, "s", "x")])
    rest = {"fct_orders": orders, "dim_products": products}
    got = {r.table_name: tuple(r)[1:] for r in compare_tables({"dim_customers": new, **rest}, {"dim_customers": old, **rest}).collect()}
    assert got == {"dim_customers": (3, 4, 1, 2, 1), "fct_orders": (1, 1, 0, 0, 0), "dim_products": (1, 1, 0, 0, 0)}


class FailingModel:
    """Made up for the test: fails for one subject."""

    def __call__(self, keys, prompts, temperature, max_tokens):
        return [(None, "no answer") if k == "c2" else (f"{p} at {temperature}, {max_tokens}", "") for k, p in zip(keys, prompts)]


def test_retry_calls_failed_subjects_only(spark, tmp_path):
    at = dt.datetime(2025, 1, 5)
    rows = [(1, "customer", "c1", "old", "fine", "", at), (2, "customer", "c2", "old", None, "timeout", at), (3, "customer", "c3", "old", None, "timeout", at), (4, "product", "p1", "old", "x", None, at)]
    replies = spark.createDataFrame(rows, "reply_id long, subject_type string, subject_id string, prompt string, raw_text string, status string, generated_at timestamp")
    customers = spark.createDataFrame([(f"c{i}", f"ask {i}") for i in range(1, 5)], "customer_id string, prompt string")
    products = spark.createDataFrame([("p1", "ask p")], "product_id string, prompt string")
    targets = enrich.enrichment_retry_targets(customers, products, replies)
    after = enrich.retry_failed(targets, replies, FailingModel, str(tmp_path / "new"), parallel=2, now=dt.datetime(2024, 1, 1))
    assert {tuple(r) for r in enrich.latest_replies(customers, products, after, targets).collect()} == {
        ("customer", "c1", "fine", "", 1, False), ("customer", "c2", None, "no answer", 2, True),
        ("customer", "c3", "ask 3 at 0.1, 150", "", 2, True), ("product", "p1", "ask p at 0.1, 150", "", 2, True)}
    assert [r.subject_id for r in enrich.enrichment_retry_targets(customers, products, after).collect()] == ["c2"]
    assert after.where(F.col("reply_id") > 4).count() == 3


def test_only_the_failed_shard_is_repeated(spark, tmp_path):
    products = spark.createDataFrame([(f"p{i}",) for i in range(40)] + [(None,)], "product_id string")

    def work(run, fails):
        answer = F.when(enrich.shard_of("product_id") == fails, F.raise_error(F.lit("no answer"))).otherwise(F.lit(run))
        return lambda part: part.select("product_id", answer.cast("int").alias("run"))

    with pytest.raises(Exception, match="no answer"):
        enrich.in_shards(products, "product_id", work(1, 2), str(tmp_path)).collect()
    done = enrich.in_shards(products, "product_id", work(2, -1), str(tmp_path))
    assert done.count() == 41 and done.select("product_id").distinct().count() == 41
    assert {(r[0], r[1]) for r in done.select(enrich.shard_of("product_id"), "run").collect()} == {(0, 1), (1, 1), (2, 2), (3, 2)}
