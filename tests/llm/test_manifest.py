"""Manifest trees against a plain construction, level by level."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import merkle_manifest as manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    """All levels of a tree, from the leaves to its root."""
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([sha(*found[-1][i:i + 2]) for i in range(0, len(found[-1]), 2)])
    return found


def way_up(found, place):
    """The siblings of a leaf, empty where it has none."""
    return [(found[k][place >> k ^ 1:][:1] or [""])[0] if (place >> k ^ 1) < len(found[k]) else "" for k in range(len(found) - 1)]


@pytest.mark.parametrize("height", [0, 1, 4, 6])
def test_log_places_address_every_node(height):
    for count in {1, 2, 3, 5, 6, 11, 16, 37, 64} if height else {1}:
        if count > 1 << height:
            continue
        leaves, log = [sha(str(i)) for i in range(count)], None
        found = levels(leaves)
        while len(found) <= height:
            found.append([sha(*found[-1])])
        log = manifest.completion_log(leaves, height)
        assert len(log) == sum(map(len, found)) and log[-1] == found[height][0]
        for level in range(height + 1):
            places = manifest.log_places(level, np.arange(len(found[level]) + 2), count).tolist()
            assert [log[p] for p in places[:-2]] == found[level] and places[-2:] == [-1, -1]


@pytest.mark.parametrize("run_levels", [2, 12])
def test_proofs_against_plain_trees(spark, run_levels):
    """With runs of four leaves the trees have several tiers."""
    sizes = {None: 1, "": 2, "de": 21, "en": 70, "es": 5, "ﬁ": 4, "😀": 3}
    rows = [(i * 7 % 1000, lang, None if i % 5 else f"é{i}") for lang, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5)
    table = table.withColumn("digest", manifest.row_digest("doc_id", "lang", "text"))
    leaf = lambda row: sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))
    trees = {lang: levels([leaf(r) for r in sorted(r for r in rows if r[1] == lang)]) for lang in sizes}
    top = levels([trees[lang][-1][0] for lang in sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))])
    order = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    proven = manifest.prove_rows(table, "lang", "doc_id", levels=run_levels)
    found = proven.select("*", manifest.proof_digest(F.col("siblings")).alias("proof"), manifest.folded_root(F.col("row.digest"), F.col("siblings")).alias("folded"),
                          manifest.folded_root(F.sha2(F.lit("changed"), 256), F.col("siblings")).alias("changed")).collect()
    assert len(found) == len(rows)
    for r in found:
        tree = trees[r.row.lang]
        assert (r.row.digest, r.subroot, r.root) == (leaf((r.row.doc_id, r.row.lang, r.row.text)), tree[-1][0], top[-1][0])
        expected = way_up(tree, tree[0].index(r.row.digest)) + way_up(top, order.index(r.row.lang))
        assert [s.digest for s in r.siblings] == expected and r.proof == sha(*expected)
        assert r.folded == r.root != r.changed


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (1, "c")]
    table = spark.createDataFrame(rows, "doc_id long, total string").select("*", F.lit("en").alias("tree"), manifest.row_digest("doc_id", "total").alias("digest"))
    found = manifest.prove_rows(table, "tree", "doc_id").withColumn("folded", manifest.folded_root(F.col("row.digest"), F.col("siblings"))).collect()
    assert len(found) == 5 and all(r.folded == r.root for r in found)


def test_no_rows(no_docs):
    assert manifest.prove_rows(no_docs.withColumn("digest", manifest.row_digest("text")), "source", "doc_id").count() == 0
