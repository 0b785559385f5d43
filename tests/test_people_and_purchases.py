"""Customer groups, contact history, baskets and repurchase scores against results worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from shoplake.plans.people import CONTACT_COLUMNS, contact_history, identity_groups
from shoplake.plans.purchases import bought_together, repurchase_scores, scored_repurchases
from shoplake.sources.layouts import CUSTOMER_COLUMNS


def test_shared_contacts_chain_into_groups(spark):
    # Made up for the test.
    rows = [("c5", "a@x", "555-0001-22", "FRANCE"), ("c2", "a@x", None, "SPAIN"), ("c9", None, "(555) 000122", "FRANCE"), ("c1", "b@x", "555000122", "SPAIN"),
            ("c3", "", "12", "SPAIN"), ("c4", "", "1-2", "SPAIN"), ("c6", None, "7654321", ""), ("c7", None, "7654321", None), ("c8", None, "7654321", "")]
    customers = spark.createDataFrame(rows, "customer_id string, email string, phone string, country string")
    got = {r.customer_id: (r.group_id, r.group_size) for r in identity_groups(customers).collect()}
    assert got == {c: (c, 1) for c in ("c1", "c3", "c4", "c6", "c7", "c8")} | {c: ("c2", 3) for c in ("c2", "c5", "c9")}
    assert identity_groups(customers.limit(0)).count() == 0


def test_history_keeps_what_changed(spark):
    silver = spark.createDataFrame([("c1", "ann", "lee", "a@x", "1", "PARIS", "FRANCE"), ("c2", None, None, None, None, None, None)],
                                   ", ".join(f"{c} string" for c in ["customer_id", *CONTACT_COLUMNS]))
    day = lambda n: dt.datetime(2025, 1, n)
    # Made up for the test: customer, e-mail, city, file, arrival.
    sent = [("c1", None, "rome", "f1", day(1)), ("c1", None, "rome", "f1", day(2)), ("c1", "A@x", None, "f2", day(3)), ("c1", "b@x", "Rome", "f3", day(4)),
            ("c3", "c@x", None, "f1", day(1)), (" ", "d@x", None, "f1", day(1))]
    rows = [tuple({"customer_id": c, "email": e, "city": t}.get(name) for name in CUSTOMER_COLUMNS) + (f, at) for c, e, t, f, at in sent]
    deltas = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CUSTOMER_COLUMNS) + ", source_file string, landed_at timestamp")
    got = contact_history(silver, deltas).select("customer_id", "version", "email", "city", "valid_from", "valid_to", "is_current").collect()
    assert {tuple(r) for r in got} == {
        ("c1", 1, "a@x", "PARIS", None, day(1), False), ("c1", 2, "a@x", "ROME", day(1), day(4), False), ("c1", 3, "b@x", "ROME", day(4), None, True),
        ("c2", 1, None, None, None, None, True), ("c3", 1, "c@x", None, day(1), None, True)}


def test_pairs_count_baskets(spark):
    orders = spark.createDataFrame([(f"o{i}",) for i in range(5)], "order_id string")
    lines = [("o0", "a"), ("o0", "b"), ("o0", "b"), ("o1", "b"), ("o1", "a"), ("o2", "a"), ("o2", "c"), ("o3", "c"), ("o4", "gone"), ("none", "a"), ("o3", None)]
    items = spark.createDataFrame(lines, "order_id string, product_id string")
    products = spark.createDataFrame([("a",), ("b",), ("c",)], "product_id string")
    assert [tuple(r) for r in bought_together(orders, items, products).collect()] == [("a", "b", 2, 3, 2, 2 * 4 / (3 * 2))]


def test_scores_ignore_the_future(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    # Frequent customers order every 30 days, the others once.
    rows = [(f"often{i}", day(30 * k + i % 5)) for i in range(60) for k in range(12)] + [(f"once{i}", day(i * 3)) for i in range(60)] + [("undated", None)]
    orders = spark.createDataFrame(rows, "customer_id string, order_date date")
    past, coming = scored_repurchases(orders)
    found = {r.customer_id: r for r in past.collect()}
    assert "undated" not in found and all(0 <= r.score <= 1 for r in found.values())
    assert min(r.score for c, r in found.items() if c.startswith("often")) > max(r.score for c, r in found.items() if c.startswith("once"))
    assert coming.count() == 120
    until = F.lit(day(250))
    scores = lambda table: sorted(map(tuple, repurchase_scores(table, until).collect()))
    assert scores(orders) == scores(orders.where(F.col("order_date") <= until))
