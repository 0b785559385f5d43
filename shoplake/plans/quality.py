"""Data-quality checks: duplicate raw keys, NULL violations, gold assertions, scan rules,
orphan keys and the registered data contract.

Every check is a grouped or global aggregate; violation counts never
collect rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.clean import blank_to_null
from shoplake.operators.hot_keys import join_hot_keys
from shoplake.operators.measures import ratio
from shoplake.sources.layouts import FEED_KEYS, RAW_TABLES


def _now(now) -> Column:
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def raw_key_duplicates(raws: dict[str, DataFrame]) -> DataFrame:
    """Trimmed keys found on two or more rows of a raw feed, with their row and file counts."""
    parts = []
    for entity, df in raws.items():
        rows = df.select(blank_to_null(F.col(FEED_KEYS[entity])).alias("key_value"), "source_file").where(F.col("key_value").isNotNull())
        again = rows.groupBy("key_value").agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)
        # Files are told apart for repeated keys only, so that a task never holds all keys with all their files.
        counts = join_hot_keys(rows, again, ["key_value"]).groupBy("key_value", "row_count").agg(
            F.count_distinct("source_file").alias("file_count"))
        parts.append(counts.select(
            F.lit(RAW_TABLES[entity]).alias("table_name"), "key_value",
            F.col("row_count").cast("bigint").alias("row_count"),
            F.col("file_count").cast("bigint").alias("file_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Required (non-NULL) columns of the silver tables, with each table's key column.
SILVER_REQUIRED = {
    "stg_customers": ("customer_id", ["customer_id", "email"]),
    "stg_orders": ("order_id", ["order_id", "customer_id", "order_date"]),
    "stg_order_items": ("order_item_id", ["order_item_id", "order_id", "product_id"]),
    "stg_products": ("product_id", ["product_id", "product_name"]),
}


def null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table, row and required column that is NULL. Reports; never stops a write."""
    parts = []
    for name, df in tables.items():
        key, required = SILVER_REQUIRED[name]
        missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]),
                           lambda x: x.isNotNull())
        rows = df.select(F.col(key).alias("row_key"), missing.alias("_missing")).where(F.size("_missing") > 0)
        parts.append(rows.select(F.lit(name).alias("table_name"), "row_key",
                                 F.explode("_missing").alias("column_name")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_key_count(df: DataFrame, key: str) -> DataFrame:
    """Number of key values found on more than one row, as a one-row table ``n``."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_c")).agg(F.count_if(F.col("_c") > 1).alias("n"))


def null_row_count(df: DataFrame, cols: list[str]) -> DataFrame:
    """Number of rows with any of ``cols`` NULL, as a one-row table ``n``."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.agg(F.count_if(cond).alias("n"))


def assertion_results(dim_customers: DataFrame, fct_orders: DataFrame, dim_products: DataFrame,
                      mart: DataFrame, now=None) -> DataFrame:
    """Seven gold assertions as operations-report rows: COMPLETED at zero violations, else ERROR."""
    checks = [
        ("dim_customers / uniqueKey", duplicate_key_count(dim_customers, "customer_id")),
        ("dim_customers / nonNull", null_row_count(dim_customers, ["customer_id"])),
        ("fct_orders / uniqueKey", duplicate_key_count(fct_orders, "order_id")),
        ("fct_orders / nonNull", null_row_count(fct_orders, ["order_id", "customer_id", "order_date"])),
        ("dim_products / uniqueKey", duplicate_key_count(dim_products, "product_id")),
        ("dim_products / nonNull", null_row_count(dim_products, ["product_id", "product_name"])),
        ("mart_revenue_summary / nonNull", null_row_count(mart, ["summary_date", "country"])),
    ]
    parts = [c.select(F.lit("ASSERTION: " + name).alias("entity"), F.col("n").cast("bigint").alias("n"))
             for name, c in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    ts = _now(now)
    n = F.col("n")
    return out.select(
        "entity",
        F.when(n == 0, F.lit("COMPLETED")).otherwise(F.lit("ERROR")).alias("status"),
        n.alias("rows_merged"),
        F.lit(0).cast("bigint").alias("rows_inserted"),
        F.lit(0).cast("bigint").alias("rows_updated"),
        F.when(n > 0, F.concat(n.cast("string"), F.lit(" DQ violation(s) detected"))).alias("error_message"),
        F.lit(0).cast("bigint").alias("duration_secs"),
        F.lit("assertion-check").alias("run_id"),
        F.to_date(ts).alias("run_date"),
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm").alias("run_ts"),
        ts.alias("started_at"),
        ts.alias("completed_at"),
    )


def _rule_rows(df: DataFrame, table: str, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """Evaluated and failed counts for row-level rules of one table in a single aggregate."""
    agg = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.coalesce(fail, F.lit(True))).alias(f"_f{i}")
                                                    for i, (_, _, fail) in enumerate(rules)])
    rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                              F.lit(rule).alias("rule"), F.col("_n").alias("evaluated"),
                              F.col(f"_f{i}").alias("failed"))
                     for i, (col, rule, _) in enumerate(rules)])
    return agg.select(F.inline(rows))


def _unique_rule(df: DataFrame, table: str, col: str) -> DataFrame:
    """Rows failing uniqueness: NULL values and every row whose value occurs more than once."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    agg = counts.agg(F.sum("_c").alias("evaluated"),
                     F.sum(F.when(F.col(col).isNull() | (F.col("_c") > 1), F.col("_c")).otherwise(0))
                     .alias("failed"))
    return agg.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                      F.lit("unique").alias("rule"), "evaluated", "failed")


def quality_scan(fct_orders: DataFrame, dim_customers: DataFrame, dim_products: DataFrame,
                 today: str = "2025-02-01") -> DataFrame:
    """Nine declared scan rules with evaluated rows, failed rows and pass ratio (NULL fails every rule)."""
    day = F.lit(today).cast("date")
    parts = [
        _rule_rows(fct_orders, "fct_orders", [
            ("order_id", "not_null", F.col("order_id").isNull()),
            ("order_date", "not_future", F.col("order_date") > day),
            ("total_amount", "non_negative", F.col("total_amount") < 0),
        ]),
        _unique_rule(fct_orders, "fct_orders", "order_id"),
        _rule_rows(dim_customers, "dim_customers", [
            ("customer_id", "not_null", F.col("customer_id").isNull()),
            ("email", "contains_at", ~F.col("email").contains("@")),
        ]),
        _unique_rule(dim_customers, "dim_customers", "customer_id"),
        _rule_rows(dim_products, "dim_products", [
            ("product_id", "not_null", F.col("product_id").isNull()),
            ("unit_price", "positive", F.col("unit_price") <= 0),
        ]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.select("table_name", "column_name", "rule",
                     F.coalesce(F.col("evaluated"), F.lit(0)).cast("bigint").alias("evaluated"),
                     F.coalesce(F.col("failed"), F.lit(0)).cast("bigint").alias("failed"))
    return out.select("*", ratio(F.col("evaluated") - F.col("failed"), F.col("evaluated")).alias("pass_ratio"))


def _orphans(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str, check: str) -> DataFrame:
    counts = child.where(F.col(child_key).isNotNull()).groupBy(F.col(child_key).alias("key_value")).agg(
        F.count(F.lit(1)).alias("rows"))
    parents = parent.select(F.col(parent_key).alias("key_value")).where(F.col("key_value").isNotNull())
    return counts.join(parents, "key_value", "left_anti").select(
        F.lit(check).alias("check_name"), "key_value", F.col("rows").cast("bigint").alias("rows"))


def orphan_keys(fct: DataFrame, dim_customers: DataFrame, items: DataFrame, dim_products: DataFrame,
                prompts: DataFrame, concierge: DataFrame) -> DataFrame:
    """Fact keys missing from their dimension, and enrichable customers without an insight."""
    parts = [
        _orphans(fct, "customer_id", dim_customers, "customer_id", "order_customer"),
        _orphans(items, "order_id", fct, "order_id", "item_order"),
        _orphans(items, "product_id", dim_products, "product_id", "item_product"),
        _orphans(prompts.select("customer_id").distinct(), "customer_id", concierge, "customer_id",
                 "customer_insight"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Raw source text of each typed silver column.
SILVER_SOURCES = {
    "stg_customers": {"created_date": "registration_date"},
    "stg_orders": {"order_date": "order_date", "total_amount": "total_amount", "subtotal": "subtotal"},
    "stg_order_items": {"quantity": "quantity", "unit_price": "unit_price_at_purchase",
                        "discount": "discount_applied", "subtotal": "line_total", "is_returned": "is_returned"},
    "stg_products": {"unit_price": "unit_price", "cost_price": "unit_cost", "stock_quantity": "stock_quantity",
                     "created_at": "created_date"},
}
TYPED = ("NUMERIC", "INT64", "DATE", "BOOL")


def validate_contract(kept: dict[str, DataFrame], registry_rows: list[tuple[str, str, str, bool]]) -> DataFrame:
    """Breaches of the registered contract in the silver tables.

    ``kept`` maps each silver table to its rows joined with the raw text the
    silver job kept (columns ``_raw_<name>``). ``registry_rows`` are
    ``(table, column, data_type, is_nullable)`` from the column registry.
    """
    parts = []
    for table, df in kept.items():
        checks = []
        for t, col, dtype, nullable in registry_rows:
            if t != table or col not in df.columns:
                continue
            src = SILVER_SOURCES.get(table, {}).get(col)
            if dtype in TYPED and src is not None:
                raw = F.col(f"_raw_{src}")
                checks.append((col, "type", blank_to_null(raw).isNotNull() & F.col(col).isNull()))
            if nullable is False:
                checks.append((col, "null", F.col(col).isNull()))
        if table == "stg_order_items":
            q, p, d, s = (F.col(c) for c in ("quantity", "unit_price", "discount", "subtotal"))
            present = q.isNotNull() & p.isNotNull() & d.isNotNull() & s.isNotNull()
            checks.append((None, "line_arithmetic", present & (s != q * p - d)))
        if not checks:
            continue
        agg = df.agg(*[F.count_if(cond).alias(f"_v{i}") for i, (_, _, cond) in enumerate(checks)])
        rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).cast("string").alias("column_name"),
                                  F.lit(kind).alias("check_name"), F.col(f"_v{i}").cast("bigint").alias("violations"))
                         for i, (c, kind, _) in enumerate(checks)])
        parts.append(agg.select(F.inline(rows)))
        if table == "stg_customers":
            emails = df.where(F.col("email").isNotNull()).groupBy("email").agg(F.count(F.lit(1)).alias("_c"))
            parts.append(emails.agg(F.sum(F.when(F.col("_c") > 1, F.col("_c")).otherwise(0)).alias("v")).select(
                F.lit(table).alias("table_name"), F.lit(None).cast("string").alias("column_name"),
                F.lit("duplicate_email").alias("check_name"),
                F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("violations")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("violations") > 0)
