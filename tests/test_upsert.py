"""The one-pass fold of ordered change files equals applying the files one at a time.

Targets and change files are small made-up tables with NULLs, repeated keys
and keys inserted by one file and updated by a later one.
"""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplake.operators.upsert import UpsertSpec, fold_changes

def spec() -> UpsertSpec:
    return UpsertSpec(key="k", patched=["p"], overwritten=["w"], kept=["c"],
                      insert_defaults={"p": F.lit("dflt"), "n": F.lit(0)})


def sequential(target: dict, files: list[list[tuple]]) -> dict:
    """Brute force: apply each file's rows in order to a dict of key -> row."""
    state = {k: dict(v) for k, v in target.items()}
    for rows in files:
        for k, p, w, c in rows:
            if k in state:
                row = state[k]
                if p is not None:
                    row["p"] = p
                row["w"] = w
            else:
                state[k] = {"p": p if p is not None else "dflt", "w": w, "c": c, "n": 0}
    return state


def run_fold(spark, target: dict, files: list[list[tuple]]):
    tdf = spark.createDataFrame([(k, v["p"], v["w"], v["c"], v["n"]) for k, v in target.items()],
                                "k string, p string, w string, c string, n int")
    rows = []
    for i, f in enumerate(files):
        for k, p, w, c in f:
            rows.append((k, p, w, c, dt.datetime(2025, 1, 1) + dt.timedelta(hours=i), f"f{i:02d}"))
    chg = spark.createDataFrame(rows, "k string, p string, w string, c string, landed_at timestamp, file string")
    chg = chg.select("k", "p", "w", "c", F.struct("landed_at", "file").alias("_order"))
    result = fold_changes(tdf, chg, spec())
    per_row = chg.join(result.select("k", "_inserted_by"), "k").select(
        "_order", "k", F.coalesce(F.col("_order.file") == F.col("_inserted_by"), F.lit(False)).alias("_inserted"))
    return ({r.k: {"p": r.p, "w": r.w, "c": r.c, "n": r.n} for r in result.collect()},
            sorted((r["_order"]["file"], r.k, r._inserted) for r in per_row.collect()))


keys = st.sampled_from(["a", "b", "c", "d"])
vals = st.one_of(st.none(), st.sampled_from(["x", "y", "z"]))


@settings(max_examples=15, deadline=None)
@given(target_keys=st.sets(keys, max_size=3),
       files=st.lists(st.dictionaries(keys, st.tuples(vals, vals, vals), min_size=1, max_size=3),
                      min_size=1, max_size=3))
def test_fold_equals_sequential(spark, target_keys, files):
    target = {k: {"p": None if k == "a" else "t", "w": "tw", "c": "tc", "n": 5} for k in target_keys}
    file_rows = [[(k, *v) for k, v in sorted(f.items())] for f in files]
    got, per_row = run_fold(spark, target, file_rows)
    assert got == sequential(target, file_rows)
    seen = set(target)
    want = []
    for i, f in enumerate(file_rows):
        for k, *_ in f:
            want.append((f"f{i:02d}", k, k not in seen))
        seen |= {k for k, *_ in f}
    assert per_row == sorted(want)
