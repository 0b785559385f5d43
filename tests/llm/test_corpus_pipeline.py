"""Stages of the corpus pipeline over made-up documents."""

import hashlib
import os

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.conftest import prose


def test_near_copies_with_repeated_ids(spark):
    text, other, third = (prose(i, 200) for i in (1, 2, 3))
    stage = lambda rows: sorted(map(tuple, corpus_pipeline.keep_one_of_near_copies(spark, spark.createDataFrame(rows, "text string, doc_id long"), "").collect()), key=str)
    assert stage([(text, 1), (f"{text} end", 2), (other, 3)]) == sorted([(text, 1), (other, 3)], key=str)
    rows = [(text, 1), (text, 1), (f"{text} end", 2), (other, 2), (None, 4), (None, 4), (f"new {text}", None), (third, None)]
    assert stage(rows) == sorted([(text, 1), (other, 2), (None, 4), (third, None)], key=str)


def test_encoded_documents_carry_a_digest_of_their_decoded_text(spark, docs, texts, tokenizers):
    library = Tokenizer.from_file(f"{tokenizers}/word_bpe_49k.json")
    rows = corpus_pipeline.encode(spark, docs.withColumn("lang", F.lit("en")), "").collect()
    for row in rows:
        decoded = library.decode(row.ids, skip_special_tokens=False)
        assert (row.n_tokens, row.decoded_sha256) == (len(row.ids), hashlib.sha256(decoded.encode()).hexdigest())
    assert len(rows) == len(texts)


def test_statistics_follow_the_documents_through_all_stages(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    found = {(r.stage, r.source): r for r in corpus_pipeline.corpus_statistics(spark, folder).collect()}
    stages, sent = ["documents", *(name for name, _ in corpus_pipeline.STAGES[:-1])], spark.read.parquet(f"{folder}/documents.parquet")
    sources = {r.source: r["count"] for r in sent.groupBy("source").count().collect()}
    assert found.keys() == {(stage, source) for stage in stages for source in sources}
    for source, count in sources.items():
        rows = [found[stage, source] for stage in stages]
        assert rows[0].documents == count and rows[0].dropped == 0
        assert all(b.dropped == a.documents - b.documents >= 0 and b.tokens <= a.tokens for a, b in zip(rows, rows[1:]))
    assert sum(r.dropped for r in found.values()) > 0
