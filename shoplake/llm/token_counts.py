"""Token counts of a SentencePiece BPE model without token ids.

The model's pieces never join a letter to a following space, so a text's
pieces are those of its pre-tokens: a run of spaces with the word behind it.
Each distinct pre-token is split into pieces once, the counts are joined to
how often each document holds it, and the products are summed. Distinct
pre-tokens and their counts are kept per task, because a shuffled join would
move more bytes than the texts have.
"""

from __future__ import annotations

import functools
import re
from collections import Counter

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from shoplake.llm.batches import map_texts

SPACED = re.compile(r" *[^ ]+| +$")


def pre_tokens(text: str) -> list[str]:
    """The spaces and words of a text; joined, they give it back with one space in front."""
    text = " " + text.replace("▁", " ")  # the model writes a space as this character
    return [" " + w for w in text[1:].split(" ")] if "  " not in text and text[-1] != " " else SPACED.findall(text)


class PieceCounter:
    """Counts pieces of pre-tokens; the most recent million counts are kept."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("This model has pieces that span words, so words cannot be counted one by one.")
        self.pieces = functools.lru_cache(maxsize=1 << 20)(self._pieces)

    def _pieces(self, pre_token: str) -> int:
        if pre_token == " ":  # a single space at the end of a text is a piece of its own
            return 1
        return len(self.model.encode(pre_token[1:]))  # the model puts the first space back

    def count(self, text: str) -> int:
        return sum(n * self.pieces(w) for w, n in Counter(pre_tokens(text)).items()) if text else 0


@functools.lru_cache(maxsize=2)
def piece_counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def count_tokens(docs: DataFrame, model_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row; NULL and empty texts have none.

    The driver reads the model file and sends it along, so executors need no copy.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    return map_texts(docs, [doc_id], text,
                     lambda texts, _: [[len(t.encode()) for t in texts], [piece_counter(model).count(t) for t in texts]],
                     [pa.field("n_bytes", pa.int64()), pa.field("n_tokens", pa.int64())])
