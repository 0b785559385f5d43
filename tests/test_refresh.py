"""A refresh writes every table in its layout, with the rows that the single jobs return."""

import os

from pyspark.sql import functions as F

from shoplake import jobs


def test_refresh_writes_the_revenue_mart_by_month(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    written = {r.table_name: r for r in jobs.full_refresh(spark, data).collect()}
    mart = spark.read.parquet(written["mart_revenue_summary"].path)
    assert any("summary_date=" in f for f in mart.inputFiles())
    wanted = jobs.mart_revenue_summary(spark, data).drop("updated_at")  # the run time
    assert sorted(map(str, mart.select(wanted.columns).collect())) == sorted(map(str, wanted.collect()))
    for name, key in (("stg_customers_replayed", "customer_id"), ("stg_orders_replayed", "order_id"), ("stg_products_replayed", "product_id")):
        table = spark.read.parquet(written[name].path)
        assert table.where(F.col(key).isNull()).count() == 0 and table.select(key).distinct().count() == written[name].rows


def test_hot_customers_and_products_can_be_split(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for report, key in ((jobs.rpt_cco_dashboard, "customer_id"), (jobs.rpt_cpo_dashboard, "product_id")):
            plan = report(spark, data)._jdf.queryExecution().executedPlan().toString()
            assert f"hashpartitioning({key}#" in plan and "hash of keys" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
