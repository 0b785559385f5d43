"""A text-quality classifier that compares how well two dictionaries compress a text.

One zstandard dictionary is built from good labelled text and one from bad. A
text is compressed with each, and the difference of the two sizes, divided by
their sum, becomes a probability by a logistic curve fitted on labelled texts
that neither dictionary has seen.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.batches import filter_texts, map_texts

#: Texts are compressed in blocks of this many bytes. In longer ones a text's own repetitions would hide the dictionary.
BLOCK = 2048
DICTIONARY_BYTES = 112_640
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the logistic curve over the size difference; without dictionaries, the curve's base rate."""

    good: bytes
    bad: bytes
    slope: float
    base: float

    def score(self, text: str) -> float:
        """The probability that a text is good; empty texts get the base rate."""
        return float(1 / (1 + np.exp(-(self.base + self.slope * size_difference(text, self.good, self.bad)))))


@functools.lru_cache(maxsize=8)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    held = zstandard.ZstdCompressionDict(dictionary)
    held.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=held, write_content_size=False, write_dict_id=False)


def blocks(text: str) -> list[bytes]:
    data = text.encode("utf-8", "replace")
    return [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]


def size_difference(text: str, good: bytes, bad: bytes) -> float:
    """From -1 to 1, higher if the good dictionary compresses better; 0 for an empty text."""
    if not text or not good or not bad:
        return 0.0
    with_good, with_bad = (sum(len(_compressor(d).compress(b)) for b in blocks(text)) for d in (good, bad))
    return (with_bad - with_good) / (with_bad + with_good)


def build_dictionary(texts: Sequence[str]) -> bytes:
    """A zstandard dictionary of the texts; too few texts to train one are used as they are."""
    samples = [b for t in texts for b in blocks(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and base of a logistic regression on one feature, by Newton's method with a light ridge."""
    scale = max(float(np.std(x)), 1e-9)
    rows, w = np.column_stack([x / scale, np.ones_like(x)]), np.zeros(2)
    ridge = np.diag([1e-2, 1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + ridge, rows.T @ (y - p) - ridge @ w)
        w = w + step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0] / scale), float(w[1])


def train_quality(labelled: DataFrame, texts_per_label: int = 1500, doc_id: str = "doc_id", text: str = "text",
                  label: str = "quality") -> QualityModel:
    """Learn from labelled rows (label 1 good, 0 bad; others are ignored).

    At most ``texts_per_label`` whole texts of each label are used, those whose
    ids hash lowest; two thirds build the dictionaries and one third fits the
    curve, which is then moved to the share of good labels among all labelled
    rows. If a label is missing, every text scores the smoothed share of good
    labels (one half without any label).
    """
    rows = labelled.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(label).cast("int").alias("label")).where("text != ''")
    order = F.xxhash64(F.lit("sample"), "doc_id")
    held: dict[int, list[str]] = {}
    for value in (0, 1):
        # The ids are chosen first, so that only the sample's texts reach the driver.
        own = rows.where(F.col("label") == value)
        ids = [r["doc_id"] for r in own.select("doc_id", order.alias("order")).orderBy("order", "doc_id").limit(texts_per_label).collect()]
        found = own.where(F.col("doc_id").isin(ids)).select("doc_id", "text").collect() if ids else []
        # In the order of their hashes, so that the same labels give the same model however the rows are partitioned.
        place = {doc_id: i for i, doc_id in enumerate(ids)}
        held[value] = [r["text"] for r in sorted(found, key=lambda r: (place[r["doc_id"]], r["text"]))]
    bad, good = held[0], held[1]
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    odds = float(np.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1)))
    if min(len(bad), len(good)) < 3:
        return QualityModel(b"", b"", 0.0, odds)
    dictionaries = [build_dictionary(t[len(t) // 3:]) for t in (good, bad)]
    fitted = good[:len(good) // 3] + bad[:len(bad) // 3]
    y = np.array([1.0] * (len(good) // 3) + [0.0] * (len(bad) // 3))
    slope, base = fit_curve(np.array([size_difference(t, *dictionaries) for t in fitted]), y)
    return QualityModel(*dictionaries, slope, base + odds - float(np.log(y.sum() / (len(y) - y.sum()))))


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.5, text: str = "text") -> DataFrame:
    """The rows that score ``least`` or more, with all their columns."""
    return filter_texts(docs, text, lambda texts: [model.score(t) >= least for t in texts])


def score_quality(docs: DataFrame, model: QualityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row, from its whole text."""
    return map_texts(docs, [doc_id], text, lambda texts, _: [[model.score(t) for t in texts]], [pa.field("score", pa.float64())])
