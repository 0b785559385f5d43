"""Secret scans that read each distinct text once per rule version.

Every version of a document is addressed by the SHA-256 of its text (a
blob). A ledger records which rule versions have scanned which blobs and
what they found. A scan takes only pairs of blob and rule version that the
ledger lacks, appends its findings, and findings are then joined back to all
documents that hold the blob.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.batches import map_texts
from shoplake.operators.hot_keys import join_hot_keys
from shoplake.sources.tables import path_exists


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` count if ``group`` has ``least`` characters or more.

    Raise ``version`` with any change, so that the rule reads all blobs again.
    ``hints`` are lower-case strings of which every match holds one in some case.
    """

    kind: str
    version: int
    pattern: str
    group: int
    least: int
    hints: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return f"{self.kind}:{self.version}"


RULES = (
    Rule("assign", 1, r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+))""", 2, 12,
         ("passw", "secret", "token", "key")),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 18, ("akia",)),
    Rule("hex", 1, r"[0-9a-f]+", 0, 16),
)
FINDINGS = "array<struct<start:int,rank:int,kind:string,end:int>>"
LEDGER = f"blob binary, rules array<string>, findings {FINDINGS}"


def blob_address(text: Column) -> Column:
    """The content address of a text; NULL counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def find_secrets(text: str, rules: tuple[Rule, ...]) -> list[dict]:
    """Leftmost, non-overlapping matches of each rule, in code points with the end exclusive."""
    lower, found = text.lower(), []
    for rank, rule in enumerate(rules):
        if not rule.hints or any(h in lower for h in rule.hints):
            found += [{"start": m.start(), "rank": rank, "kind": rule.kind, "end": m.end()}
                      for m in re.finditer(rule.pattern, text) if m.end(rule.group) - m.start(rule.group) >= rule.least]
    return found


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """All ledger rows; a ledger that was never written is empty."""
    return spark.read.schema(LEDGER).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], LEDGER)


def scan_unseen(docs: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES, doc_id: str = "doc_id",
                text: str = "text") -> None:
    """Scan what the ledger has not seen and append one row for each blob scanned.

    A blob's text is read from its document with the smallest id. A text moves
    once, to meet the list of rules it still needs; copies and blobs already
    scanned do not reach the patterns.
    """
    spark = docs.sparkSession
    blobs = docs.select(F.col(doc_id).alias("holder"), blob_address(F.col(text)).alias("blob")).groupBy("blob").agg(F.min("holder").alias("holder"))
    seen = read_ledger(spark, ledger_path).groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    wanted = F.array(*[F.lit(r.key) for r in rules])
    pending = (blobs.join(seen, "blob", "left")
               .select("holder", "blob", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))).alias("rules"))
               .where(F.size("rules") > 0))
    texts = docs.select(F.col(doc_id).alias("holder"), blob_address(F.col(text)).alias("blob"), F.col(text).alias("body"))
    unread = (texts.alias("t").join(pending.hint("shuffle_hash").alias("p"),
                                    (F.col("t.blob") == F.col("p.blob")) & F.col("t.holder").eqNullSafe(F.col("p.holder")))
              .select("t.blob", "rules", "body"))
    by_key = {r.key: r for r in rules}

    def scan(texts: list[str], rows: pa.RecordBatch) -> list:
        return [[find_secrets(t, tuple(by_key[k] for k in keys)) for t, keys in zip(texts, rows.column(1).to_pylist())]]

    found = pa.field("findings", pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int32())])))
    map_texts(unread, ["blob", "rules"], "body", scan, [found]).write.mode("append").parquet(ledger_path)


def findings_by_document(docs: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES, doc_id: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """``doc_id`` and its ``findings``, sorted by start: array of (start, rank, kind, end).

    Findings of older rule versions are left out. Documents with one text share
    its findings; empty and NULL texts have none. Every row gives one row.
    """
    ranks = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)])
    held = docs.select(F.col(doc_id).alias("doc_id"), blob_address(F.col(text)).alias("blob"))
    current = F.arrays_overlap("rules", F.array(*[F.lit(r.key) for r in rules]))
    ledger = read_ledger(docs.sparkSession, ledger_path).where(current & (F.size("findings") > 0)).select("blob", "rules", "findings")
    wanted = {r.kind: r.key for r in rules}
    keep = F.create_map(*[F.lit(x) for pair in wanted.items() for x in pair])
    valid = F.transform(F.filter("findings", lambda f: F.array_contains(F.col("rules"), keep[f["kind"]])),
                        lambda f: F.struct(f["start"].alias("start"), ranks[f["kind"]].alias("rank"), f["kind"].alias("kind"), f["end"].alias("end")))
    found = ledger.select("blob", valid.alias("findings")).groupBy("blob").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("findings")))).alias("findings"))
    return join_hot_keys(held, found, ["blob"], "left").select("doc_id", F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings"))
