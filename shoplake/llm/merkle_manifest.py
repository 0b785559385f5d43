"""A Merkle tree over the rows of a dataset, to prove that any row is as it was.

The rows of each group are the leaves of a tree in the order of their ids, and
the roots of the groups are the leaves of a last tree. Aligned runs of leaves
are built in parallel. A builder appends each node to its log when the node is
complete, which is postorder, so a node's place in the log follows from the
sizes of the subtrees before it. The siblings that prove a row are read from
those places. A level of runs over the roots of the runs below joins them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.operators.hot_keys import join_hot_keys
from shoplake.operators.ranking import with_global_rank
from shoplake.session import stored

#: Levels of a tree that one builder makes of its run of leaves.
LEVELS = 12
SIBLINGS = "array<struct<left:boolean,digest:string>>"


def row_digest(*values: str | Column) -> Column:
    """SHA-256 of a row's values, each as its UTF-8 length, a colon and its text, or as a dash if NULL."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _parent(*nodes: str) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def completion_log(leaves: list[str], height: int) -> list[str]:
    """The nodes of a tree of ``height`` levels above its leaves, in the order in which they are complete."""
    log, waiting = [], [None] * (height + 1)
    for node in leaves:
        log.append(node)
        level = 0
        while waiting[level]:
            node, waiting[level] = _parent(waiting[level], node), None
            log.append(node)
            level += 1
        if level < height:
            waiting[level] = node
    node = None
    for level in range(height):  # what still waits has no right sibling, or one that was closed here
        if node or waiting[level]:
            node = _parent(*filter(None, (waiting[level], node)))
            log.append(node)
    return log


def log_places(level: int, index: np.ndarray, leaves: int) -> np.ndarray:
    """Where the log of a tree of ``leaves`` leaves holds the nodes ``index`` of a level; -1 for nodes that do not exist."""
    start = index << level
    held = np.clip(leaves - start, 0, 1 << level)
    subtree = sum(-(-held >> k) for k in range(level + 1))
    # The leaves before a node form full subtrees, which have two nodes a leaf but for one each.
    return np.where(held > 0, 2 * start - np.bitwise_count(start) + subtree - 1, -1)


def _tiers(nodes: DataFrame, most: int, levels: int) -> list[DataFrame]:
    """Logs of the runs over ``nodes`` (``tree``, ``place``, ``digest``, ``total`` of the tree), then over their roots, up to one for each tree."""

    def build(run: pa.Table) -> pa.Table:
        run = run.sort_by("place")
        log = completion_log(run["digest"].to_pylist(), min(levels, (run["total"][0].as_py() - 1).bit_length()))
        return pa.table({"tree": run["tree"][:1], "run": run["run"][:1], "total": run["total"][:1], "leaves": [run.num_rows], "log": [log]})

    tiers = []
    while True:
        runs = nodes.select("tree", F.shiftright("place", levels).alias("run"), "place", "digest", "total").groupBy("tree", "run")
        tiers.append(stored(runs.applyInArrow(build, "tree long, run long, total long, leaves long, log array<string>"), "manifest-log"))
        if most <= 1 << levels:
            return tiers
        most = -(-most >> levels)
        nodes = tiers[-1].select("tree", F.col("run").alias("place"), F.element_at("log", -1).alias("digest"), F.ceil(F.col("total") / (1 << levels)).alias("total"))


def _with_siblings(nodes: DataFrame, logs: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with the siblings on their way to the last root: those in their own run, then those of the run (``above``)."""

    def look_up(members: pa.Table, run: pa.Table) -> pa.Table:
        [known] = run.to_pylist()
        place = members["place"].to_numpy() & ((1 << levels) - 1)
        height, above = min(levels, (known["total"] - 1).bit_length()), known["above"]
        digests = [*known["log"], *(s["digest"] for s in above), ""]
        places = [log_places(level, place >> level ^ 1, known["leaves"]) for level in range(height)]
        places += [np.full(len(place), len(known["log"]) + i) for i in range(len(above))]
        left = [place >> level & 1 == 1 for level in range(height)] + [np.full(len(place), s["left"]) for s in above]
        flat = lambda columns, kind: np.stack(columns, axis=1).ravel() if columns else np.array([], kind)
        entries = pa.StructArray.from_arrays([pa.array(flat(left, bool)), pa.array(digests).take(pa.array(flat(places, np.int64) % len(digests)))], ["left", "digest"])
        offsets = pa.array(np.arange(len(place) + 1) * len(places), pa.int32())
        return members.append_column("siblings", pa.ListArray.from_arrays(offsets, entries))

    addressed = nodes.withColumn("run of node", F.shiftright("place", levels))
    schema = addressed.withColumn("siblings", F.lit(None).cast(SIBLINGS)).schema
    return addressed.groupBy("tree", "run of node").cogroup(logs.groupBy("tree", "run")).applyInArrow(look_up, schema).drop("run of node")


def prove_rows(rows: DataFrame, group: str, order: str, digest: str = "digest", levels: int = LEVELS) -> DataFrame:
    """Every row as ``row``, with the ``siblings`` that prove its ``digest``, the ``subroot`` of its group and the ``root`` of all.

    Rows with equal ids are ordered by their digests. NULL is the first of the
    groups and of the ids. ``siblings`` has an entry for each level, whose
    digest is empty where a node is alone.
    """
    narrow = rows.select(F.struct("*").alias("row"), F.struct(F.col(group).alias("name")).alias("group"), F.col(order).alias("order"), F.col(digest).alias("digest"))
    ranked = with_global_rank(narrow, [F.col("group.name").asc_nulls_first(), F.col("order").asc_nulls_first(), F.col("digest")], "place")
    groups = with_global_rank(ranked.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("total")), [F.col("group.name").asc_nulls_first()], "tree")
    leaves = stored(join_hot_keys(ranked, groups, ["group"]).select("row", "digest", "total", F.col("tree") - 1, F.col("place") - F.col("first"))
                    .toDF("row", "digest", "total", "tree", "place"), "manifest-leaves")
    trees, most = groups.agg(F.count("*"), F.max("total")).first()
    logs = _tiers(leaves, most or 0, levels)
    root_of = F.element_at("log", -1)
    last = _tiers(logs[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), root_of.alias("digest"), F.lit(trees).cast("long").alias("total")), trees, levels)

    # From the last root down, each run learns the siblings above it.
    above, tiers = last[-1].withColumn("above", F.array().cast(SIBLINGS)), [*logs, *last]
    for turn in range(len(tiers) - 2, -1, -1):
        runs = tiers[turn].select(F.struct("*").alias("log"), "tree", F.col("run").alias("place"))
        if turn == len(logs) - 1:
            runs = runs.select("log", F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"))
        above = _with_siblings(runs, above, levels).select("log.*", F.col("siblings").alias("above"))
    ends = logs[-1].select("tree", root_of.alias("subroot")).join(last[-1].select(root_of.alias("root")).hint("broadcast"), how="cross")
    return join_hot_keys(_with_siblings(leaves.select("row", "tree", "place"), above, levels), ends, ["tree"]).select("row", "siblings", "subroot", "root")


def folded_root(digest: Column, siblings: Column) -> Column:
    """The root that follows from a row's digest and its siblings."""
    return F.aggregate(siblings, digest, lambda node, sibling: F.sha2(F.when(sibling["left"], F.concat(sibling["digest"], node)).otherwise(F.concat(node, sibling["digest"])), 256))


def proof_digest(siblings: Column) -> Column:
    """SHA-256 of all siblings in order, to compare proofs by."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: s["digest"]), ""), 256)
