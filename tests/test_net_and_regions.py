"""Net revenue, regional targets and report pages against results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from shoplake.plans.analyses import net_revenue, revenue_vs_target_by_region
from shoplake.plans.paging import order_pages, read_page, store_pages

MAY, JUNE, JULY = (dt.date(2024, m, 1) for m in (5, 6, 7))


def test_net_revenue_deducts_each_line_once(spark):
    orders = spark.createDataFrame([("o1", dt.date(2024, 5, 31), "completed"), ("o2", MAY, "cancelled"), ("o3", JUNE, "returned"), ("o4", None, "completed")],
                                   "order_id string, order_date date, status string")
    items = spark.createDataFrame([("o1", "p1", D(10), False), ("o1", "p1", D(4), True), ("o1", "gone", None, None), ("o2", "p1", D(7), True),
                                   ("o2", "p2", D(5), False), ("o3", "p1", D(3), None), ("o4", "p1", D(99), False), ("none", "p1", D(99), False)],
                                  "order_id string, product_id string, subtotal decimal(38,9), is_returned boolean")
    products = spark.createDataFrame([("p1", "Toys"), ("p2", "Books")], "product_id string, category string")
    assert {tuple(r) for r in net_revenue(orders, items, products).collect()} == {
        (MAY, "Toys", D(21), D(7), D(4), D(10), 0.5), (MAY, "Books", D(5), D(5), D(0), D(0), None),
        (MAY, None, D(0), D(0), D(0), D(0), 0.0), (JUNE, "Toys", D(3), D(0), D(3), D(0), 1.0)}


def test_regions_add_up_their_countries(spark):
    mart = spark.createDataFrame([(MAY, "France", D(10)), (MAY, " spain", D(5)), (JUNE, "France", D(20)), (JUNE, "Chile", D(1)), (JUNE, None, D(50))],
                                 "summary_date date, country string, gross_revenue decimal(38,9)")
    targets = spark.createDataFrame([(MAY, "FRANCE", D(20)), (JUNE, "Spain", D(40)), (JUNE, "Peru", D(0)), (JULY, "France", D(9))],
                                    "target_month date, country string, target_revenue decimal(18,2)")
    regions = spark.createDataFrame([("france ", "South"), ("Spain", "South"), ("SPAIN", None), ("Chile", None)], "country string, region string")
    assert {tuple(r) for r in revenue_vs_target_by_region(mart, targets, regions).collect()} == {
        (MAY, "South", D(15), D(20), 0.75, D(15), D(20)), (JUNE, "South", D(20), D(40), 0.5, D(35), D(60)),
        (JUNE, None, D(1), D(0), None, D(1), D(0))}


def test_pages_are_full_and_newest_first(spark, tmp_path):
    rows = [(f"o{i:02}", MAY if i % 3 else JUNE, "c", D(i)) for i in range(11)]
    report = spark.createDataFrame(rows, "order_id string, order_date date, customer_id string, order_revenue decimal(38,9)").repartition(3)
    wanted = [r[0] for r in sorted(rows, key=lambda r: (-r[1].toordinal(), r[0]))]
    pages = sorted(order_pages(report, 4).collect())
    assert [r.order_id for r in pages] == wanted and [(r.page, r.position) for r in pages] == [(i // 4 + 1, i % 4 + 1) for i in range(11)]
    store_pages(order_pages(report, 4), str(tmp_path / "pages"))
    third = read_page(spark, str(tmp_path / "pages"), 3)
    assert [r.order_id for r in sorted(third.collect())] == wanted[8:] and len(third.inputFiles()) == 1
    assert read_page(spark, str(tmp_path / "pages"), 99).count() == 0
