"""What cleaning drops or blanks in the feeds, so that suppliers can mend it at the source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.clean import blank_to_null
from shoplake.plans import silver

#: Columns whose rows are dropped if they are blank.
KEYS = {"customers": ["customer_id"], "orders": ["order_id", "customer_id"], "order_items": ["order_item_id", "order_id"], "products": ["product_id"]}
#: Feed columns that are parsed, with the cleaned columns that hold their values.
PARSED = {"customers": {"registration_date": "created_date"},
          "orders": {"order_date": "order_date", "subtotal": "subtotal", "total_amount": "total_amount"},
          "order_items": {"quantity": "quantity", "unit_price_at_purchase": "unit_price", "discount_applied": "discount", "line_total": "subtotal",
                          "is_returned": "is_returned"},
          "products": {"unit_cost": "cost_price", "unit_price": "unit_price", "stock_quantity": "stock_quantity", "created_date": "created_at"}}


def cleaned_fields(entity: str, late: bool) -> dict[str, Column]:
    """The cleaning of base feeds, or of late files, which reads the dates of orders and products leniently."""
    return {"customers": lambda: silver.customer_fields(), "orders": lambda: silver.order_fields(strict_dates=not late),
            "order_items": silver.order_item_fields, "products": lambda: silver.product_fields(strict_dates=not late)}[entity]()


def lacks_key(entity: str) -> Column:
    return reduce(lambda a, b: a | b, [blank_to_null(F.col(c)).isNull() for c in KEYS[entity]])


def rejected_values(feed: DataFrame, table: str, entity: str, late: bool) -> DataFrame:
    """Rows of a feed by file, column and exact value that has no key or cannot be read; a row counts under each of its faults."""
    fault = lambda c, reason: F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"), F.lit(reason).alias("reason"))
    cleaned = cleaned_fields(entity, late)
    faults = [F.when(blank_to_null(F.col(c)).isNull(), fault(c, "missing key")) for c in KEYS[entity]]
    faults += [F.when(blank_to_null(F.col(c)).isNotNull() & cleaned[name].isNull(), fault(c, "unreadable")) for c, name in PARSED[entity].items()]
    found = feed.select("source_file", F.explode(F.filter(F.array(*faults), lambda f: f.isNotNull())).alias("fault"))
    return (found.groupBy("source_file", "fault").agg(F.count("*").alias("row_count"))
            .select(F.lit(table).alias("table_name"), "source_file", "fault.column_name", "fault.raw_value", "fault.reason", "row_count"))


def quarantine(feed: DataFrame, table: str, entity: str) -> DataFrame:
    """The feed's rows that lack a key, whole, with their file and the reason."""
    missing = F.array_compact(F.array(*[F.when(blank_to_null(F.col(c)).isNull(), F.lit(c)) for c in KEYS[entity]]))
    rows = feed.where(lacks_key(entity))
    columns = [c for c in feed.columns if c not in ("source_file", "landed_at")]
    return rows.select(F.lit(table).alias("table_name"), "source_file", F.concat(F.lit("missing key: "), F.array_join(missing, ", ")).alias("reason"),
                       F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("row"))
