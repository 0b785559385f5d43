"""A training corpus from raw documents: filter, deduplicate, decontaminate and encode.

Each stage takes (spark, documents, data folder) and returns a table, which is
written before the next stage reads it, so a lost executor never costs more
than its stage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm import backtracking_bpe, compression_quality, decontamination, jaccard_join, line_dedup, token_counts
from shoplake.llm.own_ids import with_own_ids
from shoplake.llm.queries import tokenizer_file, train_document_quality
from shoplake.session import new_run_dir, stored
from shoplake.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, learned from the folder's labels, finds more likely good than bad; each row by its text."""
    return compression_quality.keep_good(docs, train_document_quality(spark, data_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that another document keeps; one that loses all its text that way goes.

    Rows with equal id and text are one document and keep the same lines.
    """
    kept = line_dedup.drop_repeated_lines(docs).where((F.col("n_dropped") == 0) | F.col("kept_text").rlike(r"\S"))
    changed = F.col("row").withField("text", F.col("kept_text")).withField("n_chars", F.char_length("kept_text").cast("long"))
    return kept.select(F.when(F.col("n_dropped") > 0, changed).otherwise(F.col("row")).alias("row")).select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Of rows with the same id and text one stays. Rows with the same id and
    different texts are documents of their own, as are rows without id; each
    stays or goes by its own text.
    """
    columns, (docs, key) = docs.columns, with_own_ids(docs)
    if key != "doc_id":
        docs = stored(docs.dropDuplicates([key]), "documents-once")
    copies = jaccard_join.similar_documents(docs, doc_id=key).where("doc_id != component_id").select(F.col("doc_id").alias(key))
    return docs.join(copies.hint("shuffle_hash"), key, "left_anti").select(columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth; each row is judged by its own text."""
    return decontamination.remove_contamination(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each row, their number, and a digest of the text they decode to."""
    coded = backtracking_bpe.encode_texts(docs, tokenizer_file("word_bpe_49k.json"), ["doc_id", "source", "lang"], decode=True)
    return coded.withColumn("n_tokens", F.size("ids")).withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("quality", keep_good_quality),
    ("repeated lines", drop_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("contamination", drop_contaminated),
    ("encoding", encode),
]


def run_stages(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The documents of ``data_dir`` and what each stage made of them, by its name."""
    folder, tables = new_run_dir(spark, "corpus"), {"documents": read_table(spark, data_dir, "documents")}
    for place, (name, stage) in enumerate(STAGES):
        stage(spark, list(tables.values())[-1], data_dir).write.parquet(f"{folder}/{place}")
        tables[name] = spark.read.parquet(f"{folder}/{place}")
    return tables


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; returns the encoded corpus."""
    return run_stages(spark, data_dir)[STAGES[-1][0]]


def corpus_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, dropped documents and SentencePiece tokens of each source, before the first stage and after each that drops text."""
    tables = {name: table for name, table in run_stages(spark, data_dir).items() if "text" in table.columns}
    model, places = tokenizer_file("piece_bpe_32k.model"), list(tables)
    counted = [token_counts.count_tokens(table, model, doc_id="source").select("source", F.lit(place).alias("place"), F.lit(1).alias("n"), "n_tokens")
               for place, table in enumerate(tables.values())]
    # A source that a stage empties still has a row.
    every = tables["documents"].select("source").distinct().select("source", F.explode(F.sequence(F.lit(0), F.lit(len(places) - 1))).alias("place"), F.lit(0).alias("n"), F.lit(0).alias("n_tokens"))
    totals = reduce(DataFrame.union, counted, every).groupBy("source", "place").agg(F.sum("n").alias("documents"), F.sum("n_tokens").alias("tokens"))
    before = F.lag("documents").over(Window.partitionBy("source").orderBy("place"))
    return totals.select(F.element_at(F.array(*map(F.lit, places)), F.col("place") + 1).alias("stage"), "source", "documents",
                         F.coalesce(before - F.col("documents"), F.lit(0)).alias("dropped"), "tokens")
