"""Finding and removing benchmark passages in training documents.

The benchmark's word windows go to all executors as a set of hashes. Each
document's windows are looked up there, and hits are verified word by word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.batches import map_texts
from shoplake.llm.own_ids import with_own_ids
from shoplake.operators.hot_keys import join_hot_keys

WINDOW = 13
#: Benchmark words sent to the executors at a time (some 100 MB); a larger benchmark is searched in several passes.
WORDS_AT_ONCE = 2_000_000

#: ASCII letters and digits and all other characters form words; A-Z count as a-z.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    """Normalised words; in UTF-8, every byte that separates words stands for itself alone."""
    return text.encode("utf-8", "replace").translate(_BYTES).split()


class WindowIndex:
    """Windows of benchmark items: ``size`` consecutive words, or the whole of a shorter item."""

    def __init__(self, items: list[tuple[str, str]], size: int = WINDOW):
        self.number: dict[bytes, int] = {}
        self.items: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, text in items:
            words = [self.number.setdefault(w, len(self.number) + 1) for w in words_of(text)]
            for start in range(max(1, len(words) - size + 1) if words else 0):
                self.items[tuple(words[start:start + size])].add(item)
        by_length = defaultdict(list)
        for window in self.items:
            by_length[len(window)].append(window)
        self.hashes = {n: np.unique(_hash(np.array(w, np.int64).T, len(w))) for n, w in by_length.items()}

    def find(self, words: np.ndarray) -> dict[int, tuple[int, set[str]]]:
        """Start of each occurring window with its length and items, in word numbers (0: not a benchmark word)."""
        found: dict[int, tuple[int, set[str]]] = {}
        known = np.concatenate([[0], np.cumsum(words > 0)])
        for n, hashes in sorted(self.hashes.items()):
            starts = np.flatnonzero(known[n:] - known[:-n] == n)
            likely = np.isin(_hash((words[starts + i] for i in range(n)), len(starts)), hashes)
            for start in starts[likely].tolist():
                if items := self.items.get(tuple(words[start:start + n].tolist())):
                    found[start] = n, found.get(start, (0, set()))[1] | items
        return found


def _hash(columns, rows: int) -> np.ndarray:
    """One 64-bit hash for each row of word numbers."""
    mixed = np.zeros(rows, np.uint64)
    for column in columns:
        mixed = (mixed ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _scan(texts: list[str], index: WindowIndex) -> tuple[list, list, list]:
    """For each text: its words, the merged ranges of hit words, and the items found."""
    numbers, first = [], []
    for text in texts:
        first.append(len(numbers))
        numbers += [index.number.get(w, 0) for w in words_of(text)]
        numbers.append(0)  # no window spans two texts
    hits, items = [[] for _ in texts], [set() for _ in texts]
    found = index.find(np.array(numbers, np.int64))
    owners = np.searchsorted(first, sorted(found), side="right") - 1
    for start, owner in zip(sorted(found), owners.tolist()):
        length, of = found[start]
        begin, own = start - first[owner], hits[owner]
        if own and begin <= own[-1]["end"]:
            own[-1]["end"] = max(own[-1]["end"], begin + length)
        else:
            own.append({"start": begin, "end": begin + length})
        items[owner] |= of
    return [b - a - 1 for a, b in zip(first, [*first[1:], len(numbers)])], hits, [sorted(i) for i in items]


def _united(hits: Column) -> Column:
    """Ranges in order, with those that touch made one."""
    touches = lambda own, hit: (F.size(own) > 0) & (hit["start"] <= F.element_at(own, -1)["end"])
    longer = lambda own, hit: F.concat(F.slice(own, 1, F.size(own) - 1), F.array(F.struct(
        F.element_at(own, -1)["start"].alias("start"), F.greatest(F.element_at(own, -1)["end"], hit["end"]).alias("end"))))
    return F.aggregate(F.array_sort(hits), F.array().cast("array<struct<start:int,end:int>>"),
                       lambda own, hit: F.when(touches(own, hit), longer(own, hit)).otherwise(F.concat(own, F.array(hit))))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, words_at_once: int = WORDS_AT_ONCE,
                       doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit``, ``hits`` (ranges of word positions) and ``items`` (ids as strings) of each document.

    A word is hit if it lies in any occurrence of a benchmark window. NULL and
    empty texts have no words, and items without words match nothing. A NULL
    item id counts as an empty one. Every row is returned, also those that
    repeat an id or have none.
    """
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), F.coalesce(F.col(item_text), F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // (5 * words_at_once)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    fields = [pa.field("n_words", pa.int64()), pa.field("hits", pa.list_(span)), pa.field("items", pa.list_(pa.string()))]
    found, own_id = [], doc_id
    if passes > 1:
        docs, own_id = with_own_ids(docs, doc_id, text)
    for turn in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == turn)
        index = docs.sparkSession.sparkContext.broadcast(WindowIndex([tuple(r) for r in part.collect()], window))
        found.append(map_texts(docs, [own_id], text, lambda texts, _, index=index: _scan(texts, index.value), fields))
    result = found[0]
    if passes > 1:
        merged = (reduce(DataFrame.unionAll, found).groupBy(own_id)
                  .agg(F.max("n_words").alias("n_words"), _united(F.flatten(F.collect_list("hits"))).alias("hits"),
                       F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
        result = join_hot_keys(docs.select(F.col(doc_id).alias("id of row"), own_id), merged, [own_id]).drop(own_id).withColumnRenamed("id of row", doc_id)
    positions = F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["end"] - 1)))
    return result.select(F.col(doc_id).alias("doc_id"), "n_words", F.size(F.array_distinct(positions)).cast("long").alias("n_hit"), "hits", "items")


def is_contaminated(least_share: float = 0.05) -> Column:
    """Whether hit words make up at least ``least_share`` of a document with any."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(least_share) * F.col("n_words"))


def cut_spans(text: str, hits: list[dict]) -> str:
    """A text without its hit words and what stands between them."""
    places = [m.span() for m in WORD.finditer(text)]
    cuts = [0, *(p for h in hits for p in (places[h["start"]][0], places[h["end"] - 1][1])), len(text)]
    return "".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2]))


def remove_contamination(docs: DataFrame, benchmark: DataFrame, spans_only: bool = False, words_at_once: int = WORDS_AT_ONCE,
                         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, with their columns, that are left without contaminated ones; or all, with only the hit spans cut out.

    Documents whose hits stay below the share of ``is_contaminated`` are kept
    whole in the first case. Each row is judged by its own text, whether its
    id is repeated, missing or neither.
    """
    columns, (docs, own_id) = docs.columns, with_own_ids(docs, doc_id, text)
    found = find_contamination(docs, benchmark, words_at_once=words_at_once, doc_id=own_id, text=text)
    if not spans_only:
        dirty = found.where(is_contaminated()).select(F.col("doc_id").alias(own_id))
        return docs.join(dirty.hint("shuffle_hash"), own_id, "left_anti").select(columns)
    hit = found.where("n_hit > 0").select(F.col("doc_id").alias(own_id), "hits").dropDuplicates([own_id])
    rows = docs.select(F.struct(*columns).alias("row"), own_id).join(hit.hint("shuffle_hash"), own_id, "left").select("row", "hits")
    cut = map_texts(rows, ["row", "hits"], f"row.{text}", lambda texts, part: [[cut_spans(t, h or []) for t, h in zip(texts, part.column(1).to_pylist())]],
                    [pa.field("cut", pa.string())])
    return cut.select(F.when(F.col("hits").isNull(), F.col("row")).otherwise(F.col("row").withField(text, F.col("cut"))).alias("row")).select("row.*")
