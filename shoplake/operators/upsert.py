"""Keyed upserts of ordered change batches, without deletes.

Applying change files one at a time, each a full rewrite of the target,
does not scale: every file would rewrite the whole table. Instead all
pending files are folded in one pass that gives the same result as
applying them in order:

- a *patched* column takes the last non-NULL value in file order, else the
  target's value;
- an *overwritten* column takes the value of the last file holding the key
  (even NULL), else the target's value;
- a *kept* column keeps the target's value, or the value of the file that
  inserted the key.

The change rows alone are grouped by key (a ``max`` of a struct led by the file
order), and the target is joined with the result. A target that is already
parted by its key, as a grouped table is, is not shuffled again.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class UpsertSpec:
    """How each column of a target behaves under an upsert."""

    key: str
    patched: list[str] = field(default_factory=list)
    overwritten: list[str] = field(default_factory=list)
    kept: list[str] = field(default_factory=list)
    # Values of new keys for columns that the change rows do not supply or that
    # fall back to a default when the inserting row has NULL.
    insert_defaults: dict[str, Column] = field(default_factory=dict)
    # Columns computed from the final values of the row, for touched keys only.
    derived: dict[str, Column] = field(default_factory=dict)


def fold_changes(target: DataFrame, changes: DataFrame, spec: UpsertSpec) -> DataFrame:
    """Fold ordered change rows into ``target``, whose keys are unique.

    ``changes`` holds at most one row per (``_order``, key), where ``_order``
    is a struct that sorts files in application order. Returns the columns
    of ``target`` and ``_inserted_by``, the file that inserted a new key.
    """
    k = spec.key
    change_cols = [c for c in spec.patched + spec.overwritten + spec.kept if c in changes.columns and c in target.columns]
    aggs = [F.min("_order").alias("_first_order")]
    for c in change_cols:
        valued = F.struct("_order", c)
        if c in spec.patched:
            best = F.max(F.when(F.col(c).isNotNull(), valued))
        else:
            best = F.max(valued) if c in spec.overwritten else F.min(valued)
        aggs.append(best.getField(c).alias(f"_new_{c}"))
    folded = changes.groupBy(k).agg(*aggs)
    joined = target.withColumn("_in_target", F.lit(True)).join(folded, k, "full")
    is_new, touched = F.col("_in_target").isNull(), F.col("_first_order").isNotNull()

    out = {}
    for c in target.columns:
        default, new = spec.insert_defaults.get(c, F.lit(None)), F.col(f"_new_{c}")
        if c == k:
            expr = F.col(k)
        elif c not in change_cols:
            expr = F.when(is_new, default).otherwise(F.col(c))
        elif c in spec.patched:
            expr = F.coalesce(new, F.when(is_new, default).otherwise(F.col(c)))
        elif c in spec.overwritten:
            expr = F.when(touched, new).otherwise(F.col(c))
        else:
            expr = F.when(is_new, F.coalesce(new, default)).otherwise(F.col(c))
        out[c] = expr.cast(target.schema[c].dataType).alias(c)
    result = joined.select(*out.values(), touched.alias("_touched"), F.when(is_new, F.col("_first_order.file")).alias("_inserted_by"))
    for c, expr in spec.derived.items():
        result = result.withColumn(c, F.when(F.col("_touched"), expr).otherwise(F.col(c))
                                   .cast(target.schema[c].dataType))
    return result.select(*target.columns, "_inserted_by")
