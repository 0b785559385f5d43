"""Byte-pair encoding by backtracking, and decoding by an offset table.

A list of tokens is what the merge rules give exactly if every two neighbours
are compatible: merging their joined text gives the same two tokens. The
encoder takes the longest token at each position, found by an Aho-Corasick
automaton, and steps back to a shorter one where neighbours do not fit. No
position is tried again once it proved a dead end, so the time is linear.
"""

from __future__ import annotations

import functools
import json
import re
from array import array
from collections.abc import Sequence
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from shoplake.llm.batches import map_texts

#: Added to the code of a word's last character where the vocabulary marks word ends.
LAST = 0x10000

#: Printable ASCII and Latin letters: text on which lower case and letter classes are the same in every Unicode version.
PLAIN = re.compile("[!-~À-ÖØ-öø-ɏ]+")
#: Byte-level vocabularies write printable Latin-1 bytes as themselves and the others as characters from 256 on.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _SHOWN)}


class Vocabulary:
    """Tokens, merge rules and text splitting of a tokenizers file with byte-level words that hold no white space."""

    def __init__(self, spec: bytes):
        settings = json.loads(spec)
        model, self.suffix = settings["model"], settings["model"].get("end_of_word_suffix") or ""
        if settings.get("decoder") or model.get("ignore_merges") or model["type"] != "BPE":
            raise ValueError("Only BPE files without decoder and with all merges applied are supported.")
        library = Tokenizer.from_buffer(spec)
        self.normalise, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        # The library takes 10 microseconds to split a word. Plain text is split here by the file's own pattern.
        steps = [s["type"] for s in settings["normalizer"].get("normalizers", [])]
        cutters = settings["pre_tokenizer"].get("pretokenizers", [])
        usual = steps == ["NFC", "Replace", "Lowercase"] and [c["type"] for c in cutters] == ["Split", "ByteLevel"] and cutters[0]["invert"]
        self.plain_words = regex.compile(cutters[0]["pattern"]["Regex"]).findall if usual else None
        self.special = {t["content"]: np.int32(t["id"]).tobytes() for t in settings["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

        self.ids = ids = {self._symbols(t): i for t, i in model["vocab"].items()}
        self.length = {i: len(t) for t, i in ids.items()}
        self.rank, self.parts = {}, {}
        for rank, pair in enumerate(model["merges"]):
            left, right = map(self._symbols, pair if isinstance(pair, list) else pair.split(" "))
            self.rank[ids[left], ids[right]] = rank
            self.parts[ids[left + right]] = rank, ids[left], ids[right]
        self.shorter = {i: next((ids[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in ids), None) for t, i in ids.items()}
        self.automaton = ahocorasick.Automaton()
        for t, i in ids.items():
            self.automaton.add_word(t, i)
        self.automaton.make_automaton()
        self.compatible = functools.lru_cache(maxsize=1 << 19)(self._compatible)
        self.word_ids = functools.lru_cache(maxsize=1 << 18)(self._word_ids)
        self.chunk_ids = functools.lru_cache(maxsize=1 << 18)(self._chunk_ids)

        strings = {**{i: t for t, i in model["vocab"].items()}, **{t["id"]: t["content"] for t in settings["added_tokens"]}}
        pieces = [(strings.get(i, "") + " ").encode() for i in range(max(strings) + 1)]
        self.table, self.offsets = np.frombuffer(b"".join(pieces), np.uint8), np.cumsum([0, *map(len, pieces)])

    def _symbols(self, token: str) -> str:
        """A token with its last character marked instead of the suffix for word ends."""
        if self.suffix and token.endswith(self.suffix) and token != self.suffix:
            token = token[:-len(self.suffix)]
            return token[:-1] + chr(ord(token[-1]) + LAST)
        return token

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging would leave two neighbours as they are.

        The merges on both sides of the seam are undone from the latest on. At
        each step the symbols at the seam must not merge with each other
        before they merge away from it; of equal rules the left one goes first.
        """
        left_until = right_until = inf
        while True:
            rank = self.rank.get((left, right), inf)
            if rank < left_until and rank <= right_until and rank < inf:
                return False
            left_rank, _, left_part = self.parts.get(left, (-1, None, None))
            right_rank, right_part, _ = self.parts.get(right, (-1, None, None))
            if left_part is None and right_part is None:
                return True
            if left_rank > right_rank:
                left, left_until = left_part, left_rank
            else:
                right, right_until = right_part, right_rank

    def _word_ids(self, word: str) -> bytes:
        if self.suffix:
            word = word[:-1] + chr(ord(word[-1]) + LAST)
        if (whole := self.ids.get(word)) is not None:
            return np.int32(whole).tobytes()
        longest, compatible, length, size = self.automaton.iter_long, self.compatible, self.length, len(word)
        path, at, dead, token, last = [], 0, set(), next(longest(word))[1], None
        while True:
            end = at + length[token]
            if end not in dead and (last is None or compatible(last, token)):
                path.append(token)
                if end == size:
                    return array("i", path).tobytes()
                at, last, token = end, token, next(longest(word, end))[1]
            elif (shorter := self.shorter[token]) is not None:
                token = shorter
            else:  # nothing fits here: take back the token before, which must then be shorter
                dead.add(at)
                token = path.pop()
                at, last = at - length[token], path[-1] if path else None

    def _chunk_ids(self, chunk: str) -> bytes:
        if self.plain_words and PLAIN.fullmatch(chunk):
            words = self.plain_words(chunk.lower())
            return b"".join(self.word_ids(w if w.isascii() else w.encode().decode("latin-1").translate(BYTE_CHARACTERS)) for w in words)
        return b"".join(self.word_ids(word) for word, _ in self.split(self.normalise(chunk)))

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers."""
        parts = self.specials.split(text) if self.specials else [text]
        return b"".join(self.special[p] if i % 2 else b"".join(map(self.chunk_ids, p.replace("\n", " ").split(" "))) for i, p in enumerate(parts))

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of the ids, joined by spaces, copied out of one table of all tokens."""
        starts, lengths = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        index = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return self.table[index].tobytes()[:-1].decode()


@functools.lru_cache(maxsize=2)
def vocabulary(spec: bytes) -> Vocabulary:
    return Vocabulary(spec)


def _spec(tokenizer_path: str) -> bytes:
    """The driver reads the file and sends it along, so executors need no copy."""
    with open(tokenizer_path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, tokenizer_path: str, keep: Sequence[str] = ("doc_id",), text: str = "text", decode: bool = False) -> DataFrame:
    """The ``keep`` columns and ``ids`` (array of int) of every row's whole text; NULL and empty texts have no ids.

    With ``decode``, ``decoded`` holds the text of the ids. It comes from the
    same Python worker, where ``decode_ids`` holds a second vocabulary in memory.
    """
    spec = _spec(tokenizer_path)

    def encode(texts: list[str], _: pa.RecordBatch) -> list:
        coded = [vocabulary(spec).encode(t) for t in texts]
        ids = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(c) // 4 for c in coded)]), pa.int32()),
                                       pa.array(np.frombuffer(b"".join(coded), np.int32)))
        return [ids, [vocabulary(spec).decode(np.frombuffer(c, np.int32)) if c else "" for c in coded]] if decode else [ids]

    return map_texts(docs, keep, text, encode, [pa.field("ids", pa.list_(pa.int32())), pa.field("decoded", pa.string())][:1 + decode])


def decode_ids(coded: DataFrame, tokenizer_path: str, ids: str = "ids") -> DataFrame:
    """All columns and ``decoded``, the text of the ids; NULL ids give an empty text."""
    spec = _spec(tokenizer_path)
    schema = StructType([*coded.schema.fields, StructField("decoded", StringType())])

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                lists = part.column(part.schema.get_field_index(ids))
                texts = [vocabulary(spec).decode(x.values.to_numpy(zero_copy_only=False)) if x.is_valid and len(x) else "" for x in lists]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], schema.names)

    return coded.mapInArrow(run, schema)
