"""Fixed positional layouts of the four raw CSV feeds.

Every feed column is a nullable string, bound by position after one header
row. The names below are the feed layouts in file order.
"""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

# Customer feed, 21 columns in file order.
CUSTOMER_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "phone", "date_of_birth", "gender",
    "registration_date", "country", "city", "acquisition_channel", "customer_tier",
    "is_email_subscribed", "is_sms_subscribed", "preferred_device", "preferred_category",
    "loyalty_points", "account_status", "last_login_date", "referral_source_id", "marketing_segment",
]

# Order feed, 23 columns in file order.
ORDER_COLUMNS = [
    "order_id", "customer_id", "order_date", "order_status", "payment_method", "payment_status",
    "shipping_address_country", "shipping_address_city", "shipping_method", "shipping_cost",
    "subtotal", "discount_code", "discount_amount", "tax_amount", "total_amount", "session_id",
    "device_type", "acquisition_channel_at_order", "coupon_used", "is_first_order",
    "fulfillment_center", "estimated_delivery_date", "actual_delivery_date",
]

# Order-line feed, 10 columns in file order.
ORDER_ITEM_COLUMNS = [
    "order_item_id", "order_id", "product_id", "quantity", "unit_price_at_purchase",
    "discount_applied", "line_total", "is_returned", "return_reason", "return_date",
]

# Product feed, 19 columns in file order.
PRODUCT_COLUMNS = [
    "product_id", "sku", "product_name", "category", "subcategory", "brand", "unit_cost",
    "unit_price", "discount_eligible", "stock_quantity", "weight_kg", "supplier_id", "is_active",
    "created_date", "last_updated_date", "average_rating", "review_count", "return_rate", "tags",
]

FEED_COLUMNS = {
    "customers": CUSTOMER_COLUMNS,
    "orders": ORDER_COLUMNS,
    "order_items": ORDER_ITEM_COLUMNS,
    "products": PRODUCT_COLUMNS,
}

FEED_KEYS = {
    "customers": "customer_id",
    "orders": "order_id",
    "order_items": "order_item_id",
    "products": "product_id",
}

# Tables of the landed data: base extracts and late delta files per entity.
RAW_TABLES = {
    "customers": "raw_customers",
    "orders": "raw_orders",
    "order_items": "raw_order_items",
    "products": "raw_products",
}
DELTA_TABLES = {
    "customers": "customer_deltas",
    "orders": "order_deltas",
    "order_items": "order_item_deltas",
    "products": "product_deltas",
}
SILVER_TABLES = {
    "customers": "stg_customers",
    "orders": "stg_orders",
    "order_items": "stg_order_items",
    "products": "stg_products",
}


def feed_schema(entity: str) -> StructType:
    """The all-string schema of a feed, in file order."""
    return StructType([StructField(c, StringType(), True) for c in FEED_COLUMNS[entity]])
