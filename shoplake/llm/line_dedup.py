"""Removing lines that many documents repeat."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.own_ids import with_own_ids
from shoplake.operators.hot_keys import join_hot_keys

WHITE_SPACE = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """A line without ASCII white space around it, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def lines_to_drop(docs: DataFrame, least_documents: int = 2, least_length: int = 10, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """``doc_id`` and the ``places`` of its lines that another document keeps.

    A line is repeated if its key has ``least_length`` characters or more and
    occurs in ``least_documents`` documents or more. The document with the
    smallest id keeps all its copies. Keys are compared by 128-bit hashes. Ids
    must tell the documents apart.
    """
    lines = docs.select(F.col(doc_id).alias("doc_id"), F.posexplode(F.split(F.coalesce(text, F.lit("")), "\n")).alias("place", "line"))
    keyed = (lines.select("doc_id", "place", line_key(F.col("line")).alias("key")).where(F.char_length("key") >= least_length)
             .select("doc_id", "place", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check")))
    # A document counts once for each key, however often it repeats the line.
    held = keyed.groupBy("hash", "check", "doc_id").agg(F.collect_list("place").alias("places"))
    repeated = (held.groupBy("hash", "check").agg(F.count("*").alias("documents"), F.min("doc_id").alias("keeper"))
                .where(F.col("documents") >= least_documents))
    return (join_hot_keys(held, repeated, ["hash", "check"]).where("doc_id != keeper")
            .groupBy("doc_id").agg(F.flatten(F.collect_list("places")).alias("places")))


def drop_repeated_lines(docs: DataFrame, least_documents: int = 2, least_length: int = 10, doc_id: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """Every row as (``row``, ``kept_text``, ``n_lines``, ``n_dropped``); ``row`` holds all its columns as they were.

    Kept lines stay in order, joined by line feeds. A NULL or empty text has
    one empty line. Rows with equal id and text are one document, of which each
    row keeps the same lines. Rows with equal ids and different texts are
    documents of their own, as are rows without id, which come after all others.
    """
    columns, (docs, own_id) = docs.columns, with_own_ids(docs, doc_id, text)
    drops = lines_to_drop(docs, least_documents, least_length, own_id, text)
    rows = docs.select(F.struct(*columns).alias("row"), F.col(own_id).alias("doc_id"))
    joined = (rows.join(drops.hint("shuffle_hash"), "doc_id", "left")
              .select("row", F.split(F.coalesce(F.col("row")[text], F.lit("")), "\n").alias("lines"),
                      F.coalesce("places", F.array().cast("array<int>")).alias("places")))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "places")
    return (joined.select("row", "lines", kept.alias("kept"))
            .select("row", F.array_join(F.transform("kept", lambda i: F.get("lines", i)), "\n").alias("kept_text"),
                    F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped")))
