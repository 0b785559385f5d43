"""Fingerprint links against brute force over made-up documents."""

import random
import re

import numpy as np
import pytest
import xxhash

from shoplake.llm.bit_sliced_simhash import close_pairs, linked_fingerprints, similar_by_fingerprint
from shoplake.llm.comparison_blocks import least_reached
from tests.llm.conftest import prose


def plain_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius=4):
    """The smallest id that each id reaches through fingerprints within the radius."""
    component = {i: i for i in prints}
    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= radius:
                new, old = sorted((component[a], component[b]))
                component = {i: new if c == old else c for i, c in component.items()}
    return component


def test_documents_against_brute_force(spark, docs, texts):
    long = prose(77, 400)
    more = {100 + i: long.replace(" ", f" extra{i} ", i) for i in range(6)}
    table = docs.select("doc_id", "text").union(spark.createDataFrame(list(more.items()), "doc_id long, text string"))
    prints = {i: plain_fingerprint(t) for i, t in (texts | more).items()}
    component = plain_components(prints)
    found = similar_by_fingerprint(table).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {(i, f"{p:016x}", component[i]) for i, p in prints.items()}
    assert len(found) == len(prints) and len(set(component.values())) < len(component)


def test_rows_without_id_and_repeated_ids(spark):
    text, other = prose(1, 80), prose(2, 80)
    rows = [(text, None, 1), (text, 5, 2), (other, 5, 3), (other, 9, 4), (None, None, 5), ("", None, 6), (text, 5, 2)]
    found = similar_by_fingerprint(spark.createDataFrame(rows, "text string, doc_id long, component long")).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in found) == sorted(
        [("None", "5"), ("5", "5"), ("5", "5"), ("9", "5"), ("None", "None"), ("None", "None"), ("5", "5")])


def test_no_documents(no_docs):
    assert similar_by_fingerprint(no_docs).count() == 0


def flipped(rng, value, count):
    for bit in rng.sample(range(64), count):
        value ^= 1 << bit
    return value


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7])
def test_bit_planes_find_all_close_pairs(radius):
    rng = random.Random(radius)
    prints = [rng.getrandbits(64) for _ in range(90)] + [0, (1 << 64) - 1]
    prints += [flipped(rng, rng.choice(prints), rng.randrange(1, 12)) for _ in range(200)]
    a, b = close_pairs(np.array(prints, np.uint64), radius)
    near = {(i, j) for j in range(len(prints)) for i in range(j) if (prints[i] ^ prints[j]).bit_count() <= radius}
    assert set(zip(a.tolist(), b.tolist())) == near and (near or radius == 0)


def test_a_large_group_is_compared_in_blocks(spark):
    """Thousands of fingerprints around one value share their pieces."""
    rng = random.Random(4)
    centre = rng.getrandbits(64)
    prints = sorted({flipped(rng, centre, rng.randrange(7)) for _ in range(2600)} | {rng.getrandbits(64) for _ in range(50)})
    values = np.array(prints, np.uint64)
    links = linked_fingerprints(spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")).toArrow()
    place = lambda column: np.searchsorted(values, links[column].to_numpy().view(np.uint64))
    assert np.array_equal(least_reached(len(values), place("a"), place("b")), least_reached(len(values), *close_pairs(values)))
