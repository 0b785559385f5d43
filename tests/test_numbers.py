"""Number parsing and margins at their edges."""

import decimal

from pyspark.sql import functions as F

from shoplake.functions.clean import MONEY, parse_integer, parse_money
from shoplake.plans.gold import margin_pct


def test_numbers_with_a_line_feed_are_not_numbers(spark):
    rows = spark.createDataFrame([("12.50", "3"), ("12.50\n", "3\n"), ("12,50", "3.5"), (None, None)], "money string, whole string")
    got = [tuple(r) for r in rows.select(parse_money("money"), parse_integer("whole")).collect()]
    assert got == [(decimal.Decimal("12.50"), 3), (None, None), (None, None), (None, None)]


def test_margin_is_rounded_once(spark):
    prices = [("149.99", "112.50", 24.99), ("100", "75.005", 25.0), ("10", "12.5", -25.0), ("0", "1", None), ("5", None, None)]
    rows = spark.createDataFrame([p[:2] for p in prices], "price string, cost string")
    got = rows.select(margin_pct(F.col("price").cast(MONEY), F.col("cost").cast(MONEY)).cast("double")).collect()
    assert [r[0] for r in got] == [p[2] for p in prices]
