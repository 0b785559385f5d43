"""Groups of documents whose word shingles overlap, by a grouped prefix join.

Two sets with a Jaccard similarity of ``percent`` or more share a shingle
among the first few of each, in any order that holds for all sets; here rare
shingles come first. Documents with equal sets form a class, and classes with
equal prefixes and sizes form a group. Groups that share a prefix shingle are
candidates if their sizes and the shingle's places allow enough overlap. Only
then are candidate groups expanded to their members and the members' whole
texts compared.

Where many documents share a prefix shingle, as copies with small changes do,
their pairs are never written out: the documents are compared in blocks, and
each block returns one link for each document at most. Copies share most of
their shingles, so those whose documents all meet at a more common shingle are
left out, and a text is sent once for each block rather than for each shingle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.batches import in_small_batches, map_texts, slices
from shoplake.operators.components import connected_components
from shoplake.llm.shingles import shingle_sets
from shoplake.operators.hot_keys import join_hot_keys
from shoplake.session import new_run_dir

#: Shingle frequencies are counted in this many hash buckets. Sharing a bucket only changes the order of the shingles.
BUCKET_BITS = 18
#: From this many documents with one prefix shingle on, they are compared in blocks.
FEW = 48
BLOCK = 256
#: Shingles of all documents in a block, on average; a few of that many bytes are its texts.
BLOCK_SHINGLES = 1 << 21


def _buckets(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def shingle_frequencies(docs: DataFrame, size: int, text: str) -> np.ndarray:
    """How many shingles of all documents fall into each hash bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for part in slices(batch, 0):
                found = shingle_sets([t or "" for t in part.column(0).to_pylist()], size)
                total += np.bincount(_buckets(np.concatenate(found)), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], ["bucket", "n"])

    counted = in_small_batches(docs).select(text).mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(1 << BUCKET_BITS, np.int64)
    total[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    return total


def shingle_prefixes(docs: DataFrame, frequencies: np.ndarray, size: int, percent: int, doc_id: str, text: str) -> DataFrame:
    """``doc_id``, ``n_shingles``, digests of the set and of its prefix, and the ``prefix`` itself, rarest first."""
    shared = docs.sparkSession.sparkContext.broadcast(frequencies)

    def describe(texts: list[str], _: pa.RecordBatch) -> list:
        sets, prefixes = shingle_sets(texts, size), []
        for own in sets:
            length = len(own) - -(-percent * len(own) // 100) + 1 if len(own) else 0
            prefixes.append(own[np.lexsort((own, shared.value[_buckets(own)]))[:length]])
        digest = lambda values: [hashlib.blake2b(v.tobytes(), digest_size=16).digest() for v in values]
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, prefixes)]), pa.int32()), pa.array(np.concatenate(prefixes).view(np.int64)))
        return [[len(s) for s in sets], digest(sets), digest(prefixes), lists]

    return map_texts(docs, [doc_id], text, describe, [pa.field("n_shingles", pa.int64()), pa.field("shingle_set", pa.binary()),
                                                      pa.field("prefix_key", pa.binary()), pa.field("prefix", pa.list_(pa.int64()))]
                     ).withColumnRenamed(doc_id, "doc_id")


def overlap_matrix(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """The intersection size of every two sets."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, shingle, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[shingle] > 1
    owners, shingle = owners[shared], np.unique(shingle[shared], return_inverse=True)[1]
    order, total = np.argsort(shingle, kind="stable"), np.diag([len(s) for s in sets])
    owners, shingle = owners[order], shingle[order]
    product = np.zeros_like(total)
    for start in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, columns):
        low, high = np.searchsorted(shingle, [start, start + columns])
        holds = np.zeros((len(sets), columns), np.float32)
        holds[owners[low:high], shingle[low:high] - start] = 1
        product += (holds @ holds.T).astype(np.int64)
    np.fill_diagonal(product, 0)
    return product + total


def linked_in_block(ids: np.ndarray, texts: list[str], size: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of each document to the smallest id that it reaches within the block."""
    order = np.argsort(ids, kind="stable")
    sets = [s for part in range(0, len(order), 32) for s in shingle_sets([texts[i] for i in order[part:part + 32]], size)]
    sizes, overlap = np.array([len(s) for s in sets]), overlap_matrix(sets)
    linked = (overlap * (100 + percent) >= percent * (sizes[:, None] + sizes)) | np.eye(len(sets), dtype=bool)
    label, before = np.arange(len(sets)), None
    while not np.array_equal(label, before):
        before, least = label, np.where(linked, label, len(sets)).min(axis=1)
        label = np.minimum(least, least[label])
    moved = label != np.arange(len(sets))
    return ids[order][moved], ids[order][label[moved]]


def _verified(pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) among pairs that come with both texts."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                left, right = (shingle_sets([t or "" for t in part.column(i).to_pylist()], size) for i in (2, 3))
                common = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right)]
                keep = pa.array([c * (100 + percent) >= percent * (len(x) + len(y)) for c, x, y in zip(common, left, right)])
                yield part.select(["a", "b"]).filter(keep)

    return pairs.select("a", "b", "a_text", "b_text").mapInArrow(verify, pairs.select("a", "b").schema)


def main_keys(held: DataFrame) -> DataFrame:
    """The rows of ``held`` (``group_id``, ``shingle``, ``inner``, ``documents``) without keys that others cover.

    A key is covered if the most common key of all its groups is one and the
    same other key, since all of its groups meet there too.
    """
    most = held.groupBy("group_id").agg(F.max(F.struct("documents", (~F.col("inner")).alias("outer"), "shingle")).alias("most"))
    met = join_hot_keys(held, most, ["group_id"]).groupBy("shingle", "inner").agg(F.min("most").alias("least"), F.max("most").alias("most"))
    is_most = (F.col("most.shingle") == F.col("shingle")) & (F.col("most.outer") != F.col("inner"))
    return join_hot_keys(held, met.where((F.col("least") != F.col("most")) | is_most).select("shingle", "inner"), ["shingle", "inner"])


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``class_id`` and ``component_id`` of every document.

    Documents with equal sets of ``size``-word shingles share the class of their
    smallest id.
    Two documents are linked if their sets' similarity is ``percent`` of a
    hundred or more, and ``component_id`` is the smallest id that links reach.
    NULL, empty and blank texts have no shingles and are linked with nothing.
    Ids should be unique and not NULL; a row without id is linked with nothing.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "similar-documents")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    sets = stored(shingle_prefixes(docs, shingle_frequencies(docs, size, text), size, percent, doc_id, text), "sets")
    known = sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = known.groupBy("shingle_set").agg(F.min("doc_id").alias("class_id"))
    leaders = known.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi").withColumnRenamed("doc_id", "class_id")
    leaders = stored(leaders.dropDuplicates(["class_id", "shingle_set"]), "classes")

    # Classes with equal prefixes and sizes form a group, named after its smallest class.
    groups = leaders.groupBy("prefix_key", "n_shingles").agg(F.min("class_id").alias("group_id"), F.count("*").alias("members"))
    members = stored(join_hot_keys(leaders.select("class_id", "prefix_key", "n_shingles"), groups, ["prefix_key", "n_shingles"])
                     .select("class_id", "group_id", "members", "n_shingles"), "members")
    index = stored(leaders.join(members.where("class_id = group_id").drop("n_shingles"), "class_id")
                   .select("group_id", "members", "n_shingles", F.posexplode("prefix").alias("place", "shingle")), "index")

    # A group is also a candidate with itself, under a key of its own.
    own = members.where("members > 1 AND class_id = group_id").select("group_id", "members", "n_shingles", F.lit(-1).alias("place"), F.col("group_id").alias("shingle"))
    total = F.col("members") * F.col("n_shingles")
    held = index.groupBy("shingle").agg(F.sum("members").alias("documents"), F.sum(total).alias("total"), F.count("*").alias("n")).where("n > 1")
    shared = stored(join_hot_keys(index, held, ["shingle"]).drop("n")
                    .unionByName(own.withColumns({"documents": F.col("members"), "total": total})), "shared")

    few = shared.where(F.col("documents") < FEW)
    x, y = few.alias("x"), few.alias("y")
    least, larger = F.least("x.n_shingles", "y.n_shingles"), F.greatest("x.n_shingles", "y.n_shingles")
    # At a pair's first common shingle, it and all behind it must suffice for the overlap.
    reach = F.least(F.col("x.n_shingles") - F.col("x.place"), F.col("y.n_shingles") - F.col("y.place"))
    candidates = (x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & ((F.col("x.place") < 0) == (F.col("y.place") < 0)) & (F.col("x.group_id") <= F.col("y.group_id")))
                  .where((F.col("x.place") < 0) | ((F.col("x.group_id") < F.col("y.group_id")) & (100 * least >= percent * larger)
                                                   & ((100 + percent) * reach >= percent * (least + larger))))
                  .select(F.col("x.group_id").alias("x"), F.col("y.group_id").alias("y")).distinct())
    inside = members.select("class_id", "group_id")
    pairs = (candidates.join(inside.select(F.col("group_id").alias("x"), F.col("class_id").alias("a")), "x")
             .join(inside.select(F.col("group_id").alias("y"), F.col("class_id").alias("b")), "y")
             .where("x != y OR a < b").select("a", "b"))

    blocks = F.ceil(F.greatest(F.col("documents") / BLOCK, F.col("total") / BLOCK_SHINGLES)).cast("int")
    many = main_keys(shared.where(F.col("documents") >= FEW).select("group_id", "shingle", (F.col("place") < 0).alias("inner"), "documents", blocks.alias("blocks")))
    own_block = F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int")
    met = (many.join(inside, "group_id").withColumn("own", own_block)
           .select("class_id", "shingle", "inner", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"))
           .select("class_id", "shingle", "inner", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high")))

    texts = docs.select(F.col(doc_id).alias("class_id"), F.col(text).alias("body"))
    with_texts = (pairs.hint("shuffle_hash").join(texts.select(F.col("class_id").alias("a"), F.col("body").alias("a_text")), "a").hint("shuffle_hash")
                  .join(texts.select(F.col("class_id").alias("b"), F.col("body").alias("b_text")), "b"))
    link_schema = with_texts.select("a", "b").schema

    def compare(group: pa.Table) -> pa.Table:
        links = linked_in_block(group["class_id"].to_numpy(), [t or "" for t in group["body"].to_pylist()], size, percent)
        return pa.table(dict(zip(("a", "b"), links)))

    in_blocks = (met.hint("shuffle_hash").join(texts, "class_id").groupBy("shingle", "inner", "low", "high")
                 .applyInArrow(compare, link_schema))
    links = stored(_verified(with_texts, size, percent).union(in_blocks), "links")

    reached = connected_components(links).select(F.col("node").alias("class_id"), F.col("component").alias("component_id"))
    named = join_hot_keys(sets.select("doc_id", "n_shingles", "shingle_set"), classes, ["shingle_set"], "left")
    of_class = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("class_id")).otherwise(F.col("doc_id"))
    return (join_hot_keys(named.select("doc_id", "n_shingles", of_class.alias("class_id")), reached, ["class_id"], "left")
            .select("doc_id", "n_shingles", "class_id", F.coalesce("component_id", "class_id").alias("component_id")))
