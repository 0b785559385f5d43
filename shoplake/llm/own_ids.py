"""Telling documents apart where their ids do not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.hot_keys import join_hot_keys
from shoplake.operators.ranking import with_global_rank
from shoplake.session import stored

NUMBER = "document number"


def with_own_ids(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, str]:
    """The rows, and the column that identifies their documents.

    That is ``doc_id`` if no id is missing or repeated. Otherwise each pair of
    id and text is a document, numbered in the order of the ids, and rows
    without id come last. Rows with equal id and text have the same number.
    """
    if doc_id == NUMBER or docs.groupBy(doc_id).count().where(F.col(doc_id).isNull() | (F.col("count") > 1)).isEmpty():
        return docs, doc_id
    keyed = docs.withColumn("document key", F.struct(F.col(doc_id).alias("id"), F.sha2(text, 256).alias("digest")))
    order = [F.col("document key.id").asc_nulls_last(), F.col("document key.digest").asc()]
    numbers = with_global_rank(keyed.select("document key").distinct(), order, NUMBER)
    return stored(join_hot_keys(keyed, numbers, ["document key"]).drop("document key"), "numbered-documents"), NUMBER
