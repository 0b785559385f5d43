"""Silver layer: typed, cleaned, one row per key.

Each feed keeps rows with a usable key, cleans text and parses typed values
without ever failing on bad input. When a key repeats, the row from the
newest file wins; within one file the greatest row by the raw columns in
layout order wins (NULL lowest), so the choice never depends on scan order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.clean import (
    blank_to_null,
    map_labels,
    parse_boolean,
    parse_date,
    parse_integer,
    parse_money,
    title_case,
    trim_all,
)
from shoplake.operators.dedup import latest_per_key
from shoplake.sources.layouts import FEED_COLUMNS

SEGMENT_LABELS = ["Platinum", "Gold", "Silver", "Bronze"]
STATUS_LABELS = ["Active", "Inactive", "Suspended"]


def _now(now) -> Column:
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def _raw_text(entity: str, keep_raw: bool) -> list[Column]:
    """The kept row's raw feed text as ``_raw_<column>`` columns, for contract checks."""
    return [F.col(c).alias(f"_raw_{c}") for c in FEED_COLUMNS[entity]] if keep_raw else []


def keep_keyed(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop rows whose key columns are NULL or blank after trimming."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & blank_to_null(F.col(k)).isNotNull()
    return df.where(cond)


def newest_row_per_key(raw: DataFrame, entity: str, key: str) -> DataFrame:
    """One raw row per trimmed key: greatest source_file, then greatest raw columns in layout order."""
    order = ["source_file"] + FEED_COLUMNS[entity]
    return latest_per_key(raw.select(*order), trim_all(F.col(key)), order, key_name="_key")


# Cleaning expressions per entity, shared by the silver jobs and the delta merges.

def customer_fields(strict_dates: bool = True) -> dict[str, Column]:
    return {
        "first_name": F.lower(trim_all("first_name")),
        "last_name": F.lower(trim_all("last_name")),
        "email": F.lower(trim_all("email")),
        "phone": trim_all("phone"),
        "city": F.upper(trim_all("city")),
        "country": F.upper(trim_all("country")),
        "customer_segment": map_labels("customer_tier", SEGMENT_LABELS),
        "account_status": map_labels("account_status", STATUS_LABELS),
        "created_date": parse_date("registration_date", strict_dates),
    }


def order_fields(strict_dates: bool = True) -> dict[str, Column]:
    return {
        "customer_id": trim_all("customer_id"),
        "order_date": parse_date("order_date", strict_dates),
        "status": F.lower(trim_all("order_status")),
        "total_amount": parse_money("total_amount"),
        "subtotal": parse_money("subtotal"),
        "shipping_city": F.upper(trim_all("shipping_address_city")),
        "shipping_country": F.upper(trim_all("shipping_address_country")),
    }


def order_item_fields() -> dict[str, Column]:
    return {
        "order_id": trim_all("order_id"),
        "product_id": trim_all("product_id"),
        "quantity": parse_integer("quantity"),
        "unit_price": parse_money("unit_price_at_purchase"),
        "discount": parse_money("discount_applied"),
        "subtotal": parse_money("line_total"),
        "is_returned": parse_boolean("is_returned"),
    }


def product_fields(strict_dates: bool = True) -> dict[str, Column]:
    return {
        "product_name": trim_all("product_name"),
        "category": title_case(trim_all("category")),
        "sub_category": title_case(trim_all("subcategory")),
        "brand": title_case(trim_all("brand")),
        "unit_price": parse_money("unit_price"),
        "cost_price": parse_money("unit_cost"),
        "stock_quantity": parse_integer("stock_quantity"),
        "created_at": parse_date("created_date", strict_dates),
    }


def stg_customers(raw: DataFrame, now=None, keep_raw: bool = False) -> DataFrame:
    """Silver customers: trimmed id, lower-cased names and email, upper-cased place names,
    labelled tier and status, and the registration date."""
    rows = newest_row_per_key(keep_keyed(raw, ["customer_id"]), "customers", "customer_id")
    f = customer_fields()
    return rows.select(
        F.col("_key").alias("customer_id"),
        *[f[c].alias(c) for c in ["first_name", "last_name", "email", "phone", "city", "country",
                                  "customer_segment", "account_status", "created_date"]],
        "source_file",
        _now(now).alias("updated_at"),
        *_raw_text("customers", keep_raw),
    )


def stg_orders(raw: DataFrame, now=None, keep_raw: bool = False) -> DataFrame:
    """Silver orders: needs an order and a customer id; a bad date stays as NULL."""
    rows = newest_row_per_key(keep_keyed(raw, ["order_id", "customer_id"]), "orders", "order_id")
    f = order_fields()
    return rows.select(
        F.col("_key").alias("order_id"),
        *[f[c].alias(c) for c in ["customer_id", "order_date", "status", "total_amount", "subtotal",
                                  "shipping_city", "shipping_country"]],
        "source_file",
        _now(now).alias("updated_at"),
        *_raw_text("orders", keep_raw),
    )


def stg_order_items(raw: DataFrame, now=None, keep_raw: bool = False) -> DataFrame:
    """Silver order lines: needs a line and an order id; the product may be missing."""
    rows = newest_row_per_key(keep_keyed(raw, ["order_item_id", "order_id"]), "order_items", "order_item_id")
    f = order_item_fields()
    return rows.select(
        F.col("_key").alias("order_item_id"),
        *[f[c].alias(c) for c in ["order_id", "product_id", "quantity", "unit_price", "discount",
                                  "subtotal", "is_returned"]],
        "source_file",
        _now(now).alias("updated_at"),
        *_raw_text("order_items", keep_raw),
    )


def stg_products(raw: DataFrame, now=None, keep_raw: bool = False) -> DataFrame:
    """Silver products: title-cased category, sub-category and brand; cost and price as money."""
    rows = newest_row_per_key(keep_keyed(raw, ["product_id"]), "products", "product_id")
    f = product_fields()
    return rows.select(
        F.col("_key").alias("product_id"),
        *[f[c].alias(c) for c in ["product_name", "category", "sub_category", "brand", "unit_price",
                                  "cost_price", "stock_quantity", "created_at"]],
        "source_file",
        _now(now).alias("updated_at"),
        *_raw_text("products", keep_raw),
    )
