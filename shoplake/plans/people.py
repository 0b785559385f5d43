"""Who customers are: records of one person, and what their contact data was over time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.components import connected_components
from shoplake.operators.hot_keys import join_hot_keys
from shoplake.plans import merge
from shoplake.session import stored

CONTACT_COLUMNS = ["first_name", "last_name", "email", "phone", "city", "country"]
#: Shorter digit runs are not telephone numbers.
LEAST_PHONE_DIGITS = 7


def identity_groups(customers: DataFrame) -> DataFrame:
    """Groups of customers who share an email address, or a telephone number within a country.

    Links chain: a group holds everyone whom any number of links reaches, and
    is named after its least customer id. Customers who share a contact are
    linked to the least of them instead of to each other, so a contact that
    many share gives one link for each.
    """
    digits = F.regexp_replace("phone", "[^0-9]", "")
    contacts = stored(customers.select("customer_id", F.explode(F.array(
        F.when(F.col("email") != "", F.struct(F.lit("email").alias("kind"), F.col("email").alias("value"), F.lit("").alias("place"))),
        F.when((F.char_length(digits) >= LEAST_PHONE_DIGITS) & (F.col("country") != ""), F.struct(F.lit("phone").alias("kind"), digits.alias("value"), F.col("country").alias("place"))),
    )).alias("contact")).where("contact IS NOT NULL").select("customer_id", "contact.*"), "contacts")
    keys = ["kind", "value", "place"]
    least = contacts.groupBy(*keys).agg(F.min("customer_id").alias("least"), F.count("*").alias("sharing")).where("sharing > 1")
    links = stored(join_hot_keys(contacts, least, keys).select(F.col("customer_id").alias("a"), F.col("least").alias("b")), "contact-links")
    reached = connected_components(links).withColumnsRenamed({"node": "customer_id", "component": "group_id"})
    named = customers.select("customer_id").join(reached, "customer_id", "left").select("customer_id", F.coalesce("group_id", "customer_id").alias("group_id"))
    sizes = named.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return join_hot_keys(named, sizes, ["group_id"]).select("customer_id", "group_id", "group_size")


def contact_history(customers: DataFrame, deltas: DataFrame) -> DataFrame:
    """Every version of each customer's contact data, with the time in which it was valid.

    Version 1 is the silver row, valid from an unknown time, or the first file
    that names a new customer. A later file opens a version if it changes any
    value; a missing value changes nothing. ``valid_to`` is NULL for the
    current version.
    """
    changes = merge.change_rows(deltas, merge.silver_customers_merge())
    base = customers.select("customer_id", F.lit(None).cast(changes.schema["_order"].dataType).alias("_order"), *CONTACT_COLUMNS)
    in_order = Window.partitionBy("customer_id").orderBy(F.col("_order").asc_nulls_first())
    values = base.unionByName(changes.select(base.columns)).withColumns({c: F.last(c, ignorenulls=True).over(in_order) for c in CONTACT_COLUMNS})
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(in_order)) for c in CONTACT_COLUMNS])
    opening = values.withColumn("opens", (F.row_number().over(in_order) == 1) | ~same).where("opens")
    ends = F.lead("_order.landed_at").over(in_order)
    return opening.select("customer_id", F.row_number().over(in_order).alias("version"), *CONTACT_COLUMNS,
                          F.col("_order.landed_at").alias("valid_from"), ends.alias("valid_to"), ends.isNull().alias("is_current"))
