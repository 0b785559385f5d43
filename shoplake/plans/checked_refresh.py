"""Silver and gold tables rebuilt with all late files, and checked as written."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans import gold, governance, merge
from shoplake.plans.refresh import LAYOUTS
from shoplake.plans.warehouse import Warehouse
from shoplake.sources.layouts import DELTA_TABLES
from shoplake.sources.tables import append_log, read_log, write_table

#: The key of each table, and the columns that must hold a value.
KEYS = {"stg_customers": "customer_id", "stg_orders": "order_id", "stg_order_items": "order_item_id", "stg_products": "product_id",
        "dim_customers": "customer_id", "fct_orders": "order_id", "dim_products": "product_id"}
REQUIRED = {"stg_customers": ["customer_id", "email"], "stg_orders": ["order_id", "customer_id", "order_date"],
            "stg_order_items": ["order_item_id", "order_id", "product_id"], "stg_products": ["product_id", "product_name"],
            "dim_customers": ["customer_id"], "fct_orders": ["order_id", "customer_id", "order_date"],
            "dim_products": ["product_id", "product_name"], "mart_revenue_summary": ["summary_date", "country"]}
#: Values that a refresh derives from all orders and merges leave as they were.
DERIVED = {"dim_customers": ["order_count", "total_lifetime_value", "customer_segment", "churn_risk"],
           "fct_orders": ["item_count", "is_first_order"], "dim_products": ["is_active"]}
REFRESHES = "folder string, refreshed_at timestamp"


def refresh_tables(wh: Warehouse, root: str, run_id: str) -> dict[str, DataFrame]:
    """Write the eight tables with every late file applied, and make them the current ones.

    Each run writes to a folder of its own. A row in the refresh log then
    replaces the old tables by the new ones in one step, so readers never meet
    a half-written table. Columns carry their policy tags, also where another
    table copies them. Columns that the late files deliver but the registry
    lacks, or the reverse, are appended to the schema change log.
    """
    written, folder = {}, f"{root}/tables/{run_id}"

    def write(name: str, table: DataFrame) -> DataFrame:
        partitions, order = LAYOUTS.get(name, ([], []))
        partitions = [c for c in partitions if c in table.columns]
        tagged = governance.apply_column_policy(table, name, wh.column_registry, {governance.PARENT_TAG})
        write_table(tagged, f"{folder}/{name}", partitions or None, order or None)
        written[name] = wh.spark.read.parquet(f"{folder}/{name}").select(table.columns)
        return written[name]

    def replayed(name: str, entity: str, rules: merge.EntityMerge) -> DataFrame:
        return write(name, merge.apply_all(rules, getattr(wh, name), wh.deltas(entity)))

    customers = replayed("stg_customers", "customers", merge.silver_customers_merge(wh.now))
    orders = replayed("stg_orders", "orders", merge.silver_orders_merge(wh.now))
    items = replayed("stg_order_items", "order_items", merge.order_items_merge(wh.now))
    products = replayed("stg_products", "products", merge.silver_products_merge(wh.now))
    write("dim_customers", gold.dim_customers(customers, orders, wh.now))
    write("fct_orders", gold.fct_orders(orders, items, wh.now))
    write("dim_products", gold.dim_products(products, wh.now))
    write("mart_revenue_summary", gold.mart_revenue_summary(orders, wh.now))

    drift = governance.schema_drift(wh.spark, {e: wh.deltas(e) for e in DELTA_TABLES}, wh.column_registry, wh.now)
    append_log(drift, f"{root}/schema_change_log", "detected_at")
    append_log(wh.spark.range(1).select(F.lit(folder).alias("folder"), F.current_timestamp().alias("refreshed_at")), f"{root}/refreshes", "refreshed_at")
    return written


def current_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table as the newest finished refresh wrote it."""
    newest = read_log(spark, f"{root}/refreshes", REFRESHES).agg(F.max_by("folder", "refreshed_at")).first()[0]
    if newest is None:
        raise ValueError(f"No refresh has finished under {root}.")
    return spark.read.parquet(f"{newest}/{name}")


def key_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and violations of each table's declared checks: keys on several rows, and rows that lack a required value."""

    def check(table: str, name: str, rows: DataFrame, row_count: Column, violations: Column) -> DataFrame:
        return rows.agg(F.coalesce(row_count, F.lit(0)).cast("bigint").alias("row_count"), violations.cast("bigint").alias("violations")).select(
            F.lit(table).alias("table_name"), F.lit(name).alias("check_name"), "row_count", "violations")

    found = []
    for name, table in tables.items():
        if name in KEYS:
            held = table.groupBy(KEYS[name]).agg(F.count("*").alias("n"))
            found.append(check(name, "uniqueKey", held, F.sum("n"), F.count_if((F.col("n") > 1) & F.col(KEYS[name]).isNotNull())))
        lacking = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED[name]])
        found.append(check(name, "nonNull", table, F.count("*"), F.count_if(lacking)))
    return reduce(DataFrame.unionAll, found)


def compare_tables(refreshed: dict[str, DataFrame], merged: dict[str, DataFrame]) -> DataFrame:
    """Rows, keys and derived values of refreshed tables against merged ones; keys are unique on both sides."""
    found = []
    for name, values in DERIVED.items():
        side = lambda table, mark: table.select(F.col(KEYS[name]).alias("key"), F.struct(*values).alias(mark))
        both = side(refreshed[name], "new").join(side(merged[name], "old"), "key", "full")
        new, old = F.col("new").isNotNull(), F.col("old").isNotNull()
        found.append(both.agg(F.count_if(new).alias("refreshed_rows"), F.count_if(old).alias("merged_rows"), F.count_if(~old).alias("refreshed_only"),
                              F.count_if(~new).alias("merged_only"), F.count_if(new & old & ~F.col("new").eqNullSafe(F.col("old"))).alias("restated_rows"))
                     .select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionAll, found)
