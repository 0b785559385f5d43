"""Exact duplicates of long texts, found by comparing chunk recipes.

White space is normalised, and each text is cut where its own content says so:
at the first sentence end after a minimum length. Equal texts are therefore
cut alike. Chunks are deduplicated to short identifiers, verified by their
SHA-256 digests, and a text becomes the ordered list of its chunks'
identifiers (its recipe). Only digests and identifiers are shuffled, never
the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.hot_keys import join_hot_keys


def normal_text(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; NULL counts as empty."""
    # A lone space already has its final form, so only other runs are matched.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def content_chunks(text: Column, least: int = 1024, most: int = 8192) -> Column:
    """Cut after the first sentence end past ``least`` characters, or at ``most``; joined, the chunks give the text again."""
    return F.regexp_extract_all(text, F.lit(rf"(?s).{{{least},{most - 1}}}?[.!?]\x20|.{{1,{most}}}"), F.lit(0))


def chunk_identifiers(chunks: DataFrame) -> DataFrame:
    """One row (``digest``, ``chunk_id``) for each distinct ``digest``.

    The identifier is a 64-bit hash and a rank among the digests that share
    it. The rank is 0 unless two chunks collide, so equal identifiers always
    mean equal digests.
    """
    rank = F.row_number().over(Window.partitionBy("hash").orderBy("digest")) - 1
    return (chunks.where("digest IS NOT NULL").select("digest").distinct().withColumn("hash", F.xxhash64("digest"))
            .select("digest", F.struct("hash", rank.alias("rank")).alias("chunk_id")))


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document with the group of documents whose normalised text equals its own.

    Returns ``doc_id``, ``keep_id`` (the smallest id of the group), ``group_size``,
    ``kept`` and ``text_sha256`` of the normalised text. NULL and blank-free
    empty texts form one group. Repeated rows of one id and text count once;
    a NULL id is a document like any other but is kept only if it is alone.
    """
    chunks = (docs.select(F.col(doc_id).alias("doc_id"), normal_text(F.col(text)).alias("body"))
              .select("doc_id", F.unhex(F.sha2("body", 256)).alias("address"),
                      F.posexplode_outer(F.transform(content_chunks(F.col("body")), lambda c: F.unhex(F.sha2(c, 256)))).alias("place", "digest")))
    recipes = (join_hot_keys(chunks, chunk_identifiers(chunks), ["digest"], "left")
               .groupBy("doc_id", "address")
               .agg(F.sort_array(F.collect_set(F.when(F.col("place").isNotNull(), F.struct("place", "chunk_id")))).alias("placed"))
               .select("doc_id", "address", F.col("placed.chunk_id").alias("recipe")))
    groups = recipes.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return join_hot_keys(recipes, groups, ["recipe"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("address")).alias("text_sha256"))
