"""What one task holds while it cleans feeds or counts their keys stays bounded as feeds grow."""

from shoplake.functions.clean import trim_all
from shoplake.plans.quality import raw_key_duplicates
from shoplake.sources.tables import SCAN_BYTES, SCAN_SETTING, read_table


def test_feeds_are_read_in_small_parts_unless_the_session_sets_a_size(spark, sf001):
    session = spark.newSession()
    read_table(session, sf001, "raw_orders")
    assert int(session.conf.get(SCAN_SETTING).rstrip("b")) == SCAN_BYTES
    session.conf.set(SCAN_SETTING, "1m")
    read_table(session, sf001, "raw_orders")
    assert session.conf.get(SCAN_SETTING) == "1m"


def test_files_are_counted_for_repeated_keys_only(spark):
    # Made-up rows: one key in two files, one twice in a file, one once, and two without a key.
    rows = [("A", "f1"), (" A\t", "f2"), ("A", "f2"), ("B", "f1"), ("B", "f1"), ("C", "f1"), (" ", "f1"), (None, "f1")]
    found = raw_key_duplicates({"orders": spark.createDataFrame(rows, "order_id string, source_file string")})
    assert sorted(map(tuple, found.collect())) == [("raw_orders", "A", 3, 2), ("raw_orders", "B", 2, 1)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan and plan.index("count(distinct source_file") < plan.index("Join")


def test_all_unicode_white_space_is_trimmed_without_a_pattern(spark):
    spaces = "\t\n\x0b\f\r \x85\xa0\u1680\u2000\u200a\u2028\u2029\u202f\u205f\u3000"
    rows = spark.createDataFrame([(f"{spaces}a{spaces}b{spaces}",), (spaces,), ("\u200b",), (None,)], "t string").select(trim_all("t").alias("t"))
    assert [r.t for r in rows.collect()] == [f"a{spaces}b", "", "\u200b", None]
    assert "regexp" not in rows._jdf.queryExecution().optimizedPlan().toString()
