"""Grouping spelling variants of the words of a corpus.

Two words are near if one inserted, deleted or replaced letter makes one of the
other. Three quarters of the shorter word then stand unchanged in both, so words
that share three quarters meet, by length. There, a matrix product of their letter
counts gives the squared distances between all of them. One edit changes it by
two at most, and only pairs that close are compared letter by letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.batches import in_small_batches, slices
from shoplake.llm.comparison_blocks import GROUP, meet_by_key
from shoplake.session import stored

#: Words are cut into so many pieces, of which one edit changes one.
PIECES = 4
#: In Latin-1, letters stand for themselves, A-Z for a-z, and all else for a space. What Latin-1 lacks becomes a question mark.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def letter_runs(text: str) -> list[bytes]:
    """The longest runs of A-Z, a-z and U+00C0 to U+00FF in Latin-1, A-Z in lower case."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split()


def word_counts(docs: DataFrame, least_length: int = 7, text: str = "text") -> DataFrame:
    """``word`` and its occurrences ``n`` in all texts, for words of ``least_length`` letters or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0):
                found = Counter(w for t in part.column(0).to_pylist() if t for w in letter_runs(t) if len(w) >= least_length)
                yield pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in found], pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return in_small_batches(docs).select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def one_edit_apart(x: str, y: str) -> bool:
    """Whether one letter inserted into or replaced in ``x``, the shorter one if lengths differ, gives ``y``."""
    same = next((i for i, (a, b) in enumerate(zip(x, y)) if a != b), len(x))
    return x != y and x[same + (len(x) == len(y)):] == y[same + 1:]


def changed_piece(x: str, y: str) -> int:
    """The first piece of ``x`` that one edit can change to make ``y``, which is as long or longer by a letter."""
    cuts, longer = [len(x) * piece // PIECES for piece in range(PIECES + 1)], len(y) - len(x)
    return next(piece for piece in range(PIECES) if x[cuts[piece + 1]:] == y[cuts[piece + 1] + longer:])


def close_by_letters(words: list[str], rows: int = 512) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words whose letter counts have a squared distance of two at most, a shorter or earlier word first.

    The second word is longer by one letter at most. Words are taken in the
    order of their lengths, ``rows`` at a time, so each product is one of
    adjacent lengths.
    """
    lengths = np.array([len(w) for w in words])
    order = np.argsort(lengths, kind="stable")
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    used, letters = np.unique(letters, return_inverse=True)
    counts = np.bincount(np.repeat(np.arange(len(words)), lengths) * len(used) + letters, minlength=len(words) * len(used))
    # Single precision holds the squares of up to 2,000 letters exactly.
    counts = counts.reshape(len(words), -1)[order].astype(np.float32 if lengths.max() <= 2000 else np.float64)
    lengths, norms = lengths[order], (counts * counts).sum(axis=1)
    for start in range(0, len(order), rows):
        own = lengths[start:start + rows]
        end = np.searchsorted(lengths, own[-1] + 1, side="right")
        distances = norms[start:start + rows, None] + norms[start:end] - 2 * counts[start:start + rows] @ counts[start:end].T
        i, j = np.nonzero(distances <= 2)
        longer = lengths[start + j] - own[i]
        kept = (i < j) & (longer <= 1)
        yield order[start + i[kept]], order[start + j[kept]]


def near_words(words: DataFrame) -> DataFrame:
    """``word``, the number ``n_near`` of its near words, and the ``best`` of them: most frequent, then first by code points.

    Each pair meets once, by all pieces but the changed one.
    """
    length, keys = F.char_length("word"), []
    for longer in (0, 1):  # the word beside words of its own length, or of one letter less
        cut = lambda piece: F.floor((length - longer) * piece / PIECES).cast("int")
        for piece in range(PIECES):
            ends = F.substring(F.col("word"), F.lit(1), cut(piece)), F.substring(F.col("word"), cut(piece + 1) + 1 + longer, length)
            keys.append(F.struct(F.lit(piece).alias("piece"), F.lit(longer).alias("longer"), F.xxhash64(F.lit(piece), length - longer, *ends).alias("key")))

    def compare(group: pa.Table) -> pa.Table:
        names, counts = group["word"].to_pylist(), group["n"].to_pylist()
        piece, longer, own = (group[c].to_numpy() for c in ("piece", "longer", "own"))
        one_block, lengths = group["low"][0] == group["high"][0], np.array([len(w) for w in names])
        near, best = Counter(), {}
        for a, b in close_by_letters(names):
            meets = (piece[a] == piece[b]) & (longer[a] == 0) & (longer[b] == lengths[b] - lengths[a]) & (one_block | (own[a] != own[b]))
            for i, j in zip(a[meets].tolist(), b[meets].tolist()):
                if one_edit_apart(names[i], names[j]) and changed_piece(names[i], names[j]) == piece[i]:
                    for this, other in ((i, j), (j, i)):
                        near[this] += 1
                        found = -counts[other], names[other]
                        best[this] = min(best.get(this, found), found)
        return pa.table({"word": pa.array([names[i] for i in near], pa.string()), "n_near": pa.array(near.values(), pa.int64()),
                         "order": pa.array([best[i][0] for i in near], pa.int64()), "other": pa.array([best[i][1] for i in near], pa.string())})

    keyed = words.select("word", "n", F.explode(F.array(*keys)).alias("place")).select("word", "n", "place.*")
    found = meet_by_key(keyed, ["word", "n", "piece", "longer"]).groupBy(*GROUP).applyInArrow(compare, "word string, n_near long, order long, other string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("order", "other")).alias("best"))


def spelling_variants(docs: DataFrame, least_length: int = 7, least_count: int = 2, times: int = 10, text: str = "text") -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of each word of all texts.

    Words have ``least_length`` letters and ``least_count`` occurrences ``n`` or
    more. ``n_near`` counts a word's near words. ``form`` is the most frequent of
    them, of equally frequent ones the first by code points, if it occurs
    ``times`` as often as the word or more. ``root`` ends the chain of forms
    that starts at the word. NULL texts have no words.
    """
    words = stored(word_counts(docs, least_length, text).where(F.col("n") >= least_count), "words")
    is_form = -F.col("best.order") >= times * F.col("n")
    formed = stored(words.join(near_words(words), "word", "left").select(
        "word", F.when(is_form, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.order")).alias("form_n")), "word-forms")
    # Counts grow at least `times` fold from a word to its form, so chains are short. Each turn doubles the steps taken.
    roots, steps, most = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")), 1, words.agg(F.max("n")).first()[0] or 0
    while times ** steps <= most:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
        steps *= 2
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
