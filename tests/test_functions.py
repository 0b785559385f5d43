"""Edge cases of the cleaning, masking, classification and reply-parsing expressions.

All rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shoplake.functions import classify, clean, masking, replies
from shoplake.plans.enrich import reply_fields


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_trim_all_strips_tabs_and_newlines(spark):
    assert one_col(spark, [" \tC1\n ", "C1", None], clean.trim_all) == ["C1", "C1", None]


def test_title_case_after_separators(spark):
    got = one_col(spark, ["t-shirts & tops", "HOME/garden", "vip plus", None], clean.title_case)
    assert got == ["T-Shirts & Tops", "Home/Garden", "Vip Plus", None]


def test_map_labels_case_blind_and_title_case_fallback(spark):
    got = one_col(spark, [" gOLD ", "vip plus", None], lambda c: clean.map_labels(c, ["Gold", "Silver"]))
    assert got == ["Gold", "Vip Plus", None]


def test_money_needs_plain_decimal_literal(spark):
    got = one_col(spark, ["12.50", "-3", "+4.00", "16,56", "N/A", " 1.00", None], clean.parse_money)
    assert got == [Decimal("12.5"), Decimal("-3"), Decimal("4"), None, None, None, None]


def test_integer_and_boolean(spark):
    assert one_col(spark, ["3", "3.5", "x", "-2"], clean.parse_integer) == [3, None, None, -2]
    assert one_col(spark, ["TRUE", "false", "yes", "1", " true", ""], clean.parse_boolean) == [
        True, False, None, None, None, None]


def test_strict_and_lenient_dates(spark):
    values = ["2024-01-05 10:00:00", "2024-1-5 1:2:3", "2024-01-05", "05/01/2024", "2023-02-30 01:00:00",
              "not a date", None]
    strict = one_col(spark, values, clean.parse_strict_date)
    lenient = one_col(spark, values, clean.parse_lenient_date)
    d = dt.date(2024, 1, 5)
    assert strict == [d, d, None, None, None, None, None]
    assert lenient == [d, d, d, None, None, None, None]


def test_phone_mask_and_initials(spark):
    assert one_col(spark, ["+1 (555) 010-0142", "n/a", "12", None], masking.mask_phone) == [
        "XXXX-XXX-0142", "XXXX-XXX-", "XXXX-XXX-12", None]
    assert one_col(spark, ["ana", None], masking.initial) == ["A.", None]


def test_keyword_classes_first_hit_wins(spark):
    f = lambda c: classify.keyword_class(c, classify.UPSELL_CLASSES, classify.UPSELL_DEFAULT)
    got = one_col(spark, ["Bundle with a PRO case", "a product idea", "add-on charger", "nothing", None], f)
    assert got == ["Bundle", "Premium Upgrade", "Accessory Add-on", "Cross-Category", "Cross-Category"]
    g = lambda c: classify.keyword_class(c, classify.RETENTION_CLASSES, classify.RETENTION_DEFAULT)
    assert one_col(spark, ["Win back with a call", "send a VOUCHER", "say hi"], g) == [
        "Win-back", "Offer/Discount", "Personalised Outreach"]


def test_reply_shapes(spark):
    # Made-up model replies covering the shapes seen in recorded replies.
    cases = [
        ("customer", '{"persona":"P","strategy":"S"}', ("P", "S", True, False)),
        ("customer", '```json\n{"persona":"P","strategy":"S"}\n```', ("P", "S", True, False)),
        ("customer", 'Sure! {"persona":"P","strategy":"S"} Hope it helps', ("P", "S", True, False)),
        ("customer", '{"persona":"line1\\nline2","strategy":"S"}', ("line1\nline2", "S", True, False)),
        ("customer", '[{"persona":"P","strategy":"S"}]', ("P", "S", True, False)),
        ("customer", None, ("Valued customer", "Monitor engagement", False, True)),
        ("customer", "no json here", ("Valued customer", "Monitor engagement", False, True)),
        ("customer", '{"persona":"likes {braces}","strategy":"S"}', ("likes {braces}", "S", True, False)),
        ("customer", '   {"persona":"P","strategy":"S"}   ', ("P", "S", True, False)),
        ("customer", '{"persona":"","strategy":"S"}', ("Valued customer", "S", True, True)),
        ("customer", '{"persona":"A"}{"persona":"B"}', ("Valued customer", "Monitor engagement", False, True)),
        ("customer", '{"persona":"P","strategy":', ("Valued customer", "Monitor engagement", False, True)),
        ("customer", '{"persona":3,"strategy":"S"}', ("Valued customer", "S", True, True)),
        ("product", '{"cross_sell":"C","upsell":"U"}', ("C", "U", True, False)),
        ("product", '{"cross_sell":"","upsell":"U"}', ("", "U", True, False)),
        ("product", '{"crossSell":"C","up":"U"}', ("No cross-sell strategy", "Basic upsell", True, True)),
        ("product", None, ("No cross-sell strategy", "Basic upsell", False, True)),
    ]
    rows = [(i, t, f"s{i}", "p", txt, "", dt.datetime(2025, 1, 1)) for i, (t, txt, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, "reply_id long, subject_type string, subject_id string, prompt string, "
                                     "raw_text string, status string, generated_at timestamp")
    got = {r.reply_id: (r.field_1, r.field_2, r.parsed, r.used_fallback) for r in reply_fields(df).collect()}
    for i, (_, _, want) in enumerate(cases):
        assert got[i] == want, (i, cases[i][1], got[i])


def test_reply_object_rejects_scalars(spark):
    got = one_col(spark, ['"just text"', "{}"], lambda c: replies.reply_object(c).isNotNull())
    assert got == [False, True]
