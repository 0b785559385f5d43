"""Near copies by SimHash fingerprints, compared bit plane by bit plane.

A fingerprint has a bit for each position that is set in more than half of the
hashes of a text's shingles. Two fingerprints within the radius agree in at
least two of ``radius + 2`` pieces, so only those that do are brought together.
There, the bits of 64 fingerprints at one position fill one machine word, and
carry-save counters add up the distances of 64 pairs at a time.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shoplake.llm.batches import map_texts
from shoplake.llm.comparison_blocks import GROUP, least_reached, meet_by_key
from shoplake.operators.components import connected_components
from shoplake.operators.hot_keys import join_hot_keys
from shoplake.session import stored

BITS, SEED = 64, 42
#: Shingles of one text that are hashed at a time.
AT_ONCE = 1 << 16
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str, size: int = 4) -> int:
    """The majority of each bit over the hashes of a text's runs of ``size`` words, repeats included.

    A-Z count as a-z, and only ASCII white space separates words. A shorter text
    is one run, and one without words gives 0.
    """
    words = text.encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:max(1, len(words) - size + 1)].tolist()
    ends = ends[min(size, len(words)) - 1:].tolist()
    ones = np.zeros(BITS, np.int64)
    for first in range(0, len(starts), AT_ONCE):
        runs = zip(starts[first:first + AT_ONCE], ends[first:first + AT_ONCE])
        hashes = np.array([xxh64_intdigest(line[a:b], SEED) for a, b in runs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """One row for each bit position, in which a word holds that bit of 64 fingerprints."""
    planes = np.zeros((BITS, -(-len(prints) // 64) * 64), np.uint8)
    planes[:, :len(prints)] = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    return np.packbits(planes, axis=1, bitorder="little").view("<u8")


def _beyond(counter: list[np.ndarray], radius: int) -> np.ndarray:
    """Where the number that the counter's bits form, lowest first, is greater than ``radius``."""
    greater, equal = np.zeros_like(counter[0]), np.full_like(counter[0], ALL)
    for place in range(len(counter) - 1, -1, -1):
        if radius >> place & 1:
            equal &= counter[place]
        else:
            greater |= equal & counter[place]
            equal &= ~counter[place]
    return greater


def close_pairs(prints: np.ndarray, radius: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Places of all two fingerprints that differ in ``radius`` bits at most, the smaller place first."""
    planes, rows = bit_planes(prints), np.arange(len(prints))
    places = np.arange(planes.shape[1] * 64)
    # Each fingerprint is compared with those behind it.
    far = np.packbits((places <= rows[:, None]) | (places >= len(prints)), axis=1, bitorder="little").view("<u8")
    counter = [np.zeros_like(far) for _ in range(max(1, radius.bit_length()))]
    varied = np.flatnonzero(np.bitwise_or.reduce(prints ^ prints[0]) >> np.arange(BITS, dtype=np.uint64) & np.uint64(1))
    for turn, bit in enumerate(range(0, len(varied), 2)):
        differ = [planes[b] ^ np.where(prints[rows] >> np.uint64(b) & np.uint64(1), ALL, np.uint64(0))[:, None] for b in varied[bit:bit + 2]]
        # Two planes and the lowest bit of the counter make a new lowest bit and one carry.
        first, second = differ[0], differ[1] if len(differ) > 1 else np.uint64(0)
        half = counter[0] ^ first
        carry = (counter[0] & first) | (half & second)
        counter[0] = half ^ second
        for place in range(1, len(counter)):
            counter[place], carry = counter[place] ^ carry, counter[place] & carry
        far |= carry
        if turn % 4 == 3:
            near = ((far | _beyond(counter, radius)) != ALL).any(axis=1)
            if not near.all():
                rows, far, counter = rows[near], far[near], [c[near] for c in counter]
            if not len(rows):
                break
    near = np.unpackbits((~(far | _beyond(counter, radius))).view(np.uint8), axis=1, bitorder="little")
    a, b = np.nonzero(near)
    return rows[a], b


def linked_fingerprints(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct values of ``fingerprint`` within ``radius`` bits, directly or through others."""
    edges = [BITS * i // (radius + 2) for i in range(radius + 3)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in pieces) for pieces in combinations(range(radius + 2), 2)]
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long"))) for i, mask in enumerate(signed)])

    def compare(group: pa.Table) -> pa.Table:
        values = np.unique(group["fingerprint"].to_numpy())
        least = least_reached(len(values), *close_pairs(values.view(np.uint64), radius))
        moved = least != np.arange(len(values))
        return pa.table({"a": values[moved], "b": values[least[moved]]})

    met = meet_by_key(prints.select("fingerprint", F.explode(keys).alias("key")), ["fingerprint"])
    return met.groupBy(*GROUP).applyInArrow(compare, "a long, b long").distinct()


def similar_by_fingerprint(docs: DataFrame, radius: int = 4, size: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row.

    Rows are linked if their fingerprints differ in ``radius`` bits at most, and
    ``component_id`` is the smallest id that links reach. NULL, empty and blank
    texts have fingerprint 0 and are linked like any other. Rows that repeat an
    id count by their own texts. A row without id joins others but names no
    component; a component without any id has none.
    """
    marked = stored(map_texts(docs, [doc_id], text, lambda texts, _: [np.array([fingerprint(t, size) for t in texts], np.uint64).view(np.int64)],
                              [pa.field("fingerprint", pa.int64())]).withColumnRenamed(doc_id, "doc_id"), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    reached = connected_components(linked_fingerprints(distinct, radius)).withColumnRenamed("node", "fingerprint")
    member = distinct.join(reached, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    named = join_hot_keys(member, member.groupBy("component").agg(F.min("least").alias("component_id")), ["component"])
    return (join_hot_keys(marked, named.select("fingerprint", "component_id"), ["fingerprint"])
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))
