"""Corpus reports: each applies one operator to a whole table under ``data_dir`` with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import (backtracking_bpe, bit_sliced_simhash, compression_quality, decontamination, exact_dedup, html_extraction, jaccard_join, line_dedup,
                          secret_ledger, token_counts, uniform_shards)
from shoplake.session import new_run_dir
from shoplake.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, with a new ledger: counts by kind, all spans, and a digest of them."""
    docs, ledger = read_table(spark, data_dir, "documents"), new_run_dir(spark, "secret-ledger")
    secret_ledger.scan_unseen(docs, ledger)
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")
    spans = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    return (secret_ledger.findings_by_document(docs, ledger)
            .select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"), spans.alias("spans"))
            .select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("spans", 256).alias("base_sha256"), "spans"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of all with equal text."""
    return exact_dedup.duplicate_groups(read_table(spark, data_dir, "documents"))


def is_held_out(doc_id: Column) -> Column:
    """A third of all documents, whose labels no model learns from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def train_document_quality(spark: SparkSession, data_dir: str) -> compression_quality.QualityModel:
    """The quality model learned from labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out(F.col("doc_id"))).select("doc_id", "quality")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return compression_quality.train_quality(docs.join(labels, "doc_id"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is of good quality."""
    docs = read_table(spark, data_dir, "documents")
    return (compression_quality.score_quality(docs, train_document_quality(spark, data_dir))
            .select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest id that it reaches through near copies."""
    return jaccard_join.similar_documents(read_table(spark, data_dir, "documents"), size=3, percent=90).drop("class_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = decontamination.find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), decontamination.is_contaminated().alias("contaminated"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 4096 tokens."""
    counted = token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents shuffled into 24 shards whose row counts differ by one at most."""
    dealt = uniform_shards.shuffle_into_shards(read_table(spark, data_dir, "documents"), 24)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    path = tokenizer_file("word_bpe_49k.json")
    coded = backtracking_bpe.decode_ids(backtracking_bpe.encode_texts(read_table(spark, data_dir, "documents"), path), path)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document, how many other documents keep, and a digest of what is left."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def fingerprint_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest id that it reaches through close ones."""
    return bit_sliced_simhash.similar_by_fingerprint(read_table(spark, data_dir, "documents"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page and its length."""
    pages = read_table(spark, data_dir, "pages")
    return (html_extraction.extract_articles(pages, html_extraction.train_on_layouts(pages))
            .withColumn("n_chars", F.char_length("text").cast("long")))
