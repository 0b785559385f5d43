"""Duplicate operators against brute force over made-up documents."""

import hashlib
import random
import re

import numpy as np
import pytest

from shoplake.operators.components import connected_components
from shoplake.llm.exact_dedup import duplicate_groups
from shoplake.llm.jaccard_join import linked_in_block, main_keys, similar_documents
from shoplake.llm.line_dedup import drop_repeated_lines
from tests.llm.conftest import prose


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def test_exact_duplicates(docs, texts, no_docs):
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts.items()}
    for row in duplicate_groups(docs).collect():
        same = [i for i, t in normal.items() if t == normal[row.doc_id]]
        assert (row.keep_id, row.group_size, row.kept) == (min(same), len(same), row.doc_id == min(same))
        assert row.text_sha256 == hashlib.sha256(normal[row.doc_id].encode()).hexdigest()
    assert duplicate_groups(docs).count() == len(texts) and duplicate_groups(no_docs).count() == 0


def test_repeated_lines(docs, texts, no_docs):
    key = lambda line: lower(line.strip(" \t\n\v\f\r"))
    holders = {}
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    rows = drop_repeated_lines(docs).collect()
    for row in rows:
        i, lines = row.row.doc_id, (texts[row.row.doc_id] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or min(holders[key(x)]) == i]
        assert (row.kept_text, row.n_lines, row.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert len(rows) == len(texts) and drop_repeated_lines(no_docs).count() == 0


def shingles(text, size):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", lower(text or "")) if w]
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_components(texts, size, percent):
    sets = {i: shingles(t, size) for i, t in texts.items()}
    component = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[b]:
                old, new = sorted((component[a], component[b]))[::-1]
                component = {i: new if c == old else c for i, c in component.items()}
    return {(i, len(sets[i]), component[i]) for i in texts}


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_similar_documents(docs, texts, size, percent):
    found = similar_documents(docs, size, percent).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == brute_components(texts, size, percent) and len(found) == len(texts)


def test_large_group_of_near_copies(spark):
    """Over a hundred copies with changes of their own share their prefixes, so they are compared in blocks."""
    base, copies = prose(5, 200).split(" "), {}
    for i in range(130):
        words = list(base)
        for j in range(i % 4):
            words[(i * 7 + j * 31) % 200] = f"edit{i}x{j}"
        copies[i] = " ".join(words)
    found = similar_documents(spark.createDataFrame(list(copies.items()), "doc_id long, text string"), 3, 90).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == brute_components(copies, 3, 90)


def test_main_keys_bring_together_all_that_any_key_does(spark):
    rng = random.Random(3)
    holders = {shingle: rng.sample(range(40), rng.choice([2, 5, 30, 39, 40])) for shingle in range(25)}
    holders |= {shingle: list(range(100, 160)) for shingle in range(100, 400)} | {400: list(range(100, 140))}
    rows = [(group, shingle, False, len(groups)) for shingle, groups in holders.items() for group in groups] + [(g, g, True, 3) for g in (7, 120, 500)]
    kept = main_keys(spark.createDataFrame(rows, "group_id long, shingle long, inner boolean, documents long")).select("group_id", "shingle", "inner", "documents").collect()
    assert len(set(kept)) == len(kept) and set(map(tuple, kept)) <= set(rows)
    meets = lambda found: {(a, b) for key in {r[1:3] for r in found} for groups in [[r[0] for r in found if r[1:3] == key]] for a in groups for b in groups}
    assert meets([tuple(r) for r in kept]) == meets(rows)
    assert len({r.shingle for r in kept if r.shingle >= 100}) == 2


@pytest.mark.parametrize("count", [1, 3])
def test_repeated_lines_with_repeated_ids(spark, count):
    """Rows that share an id keep the lines that only they hold."""
    line, other = "a line of many letters", "another line of letters"
    rows = [(1, f"{line}\nx"), (2, f"only here, only once\n{line}"), (2, f"{line}\nand only here, once"), (2, f"{line}\nand only here, once"),
            (None, f"{other}\n{line}"), (None, f"{other}\nz"), (None, None)]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(count)).collect()
    kept = sorted((str(r.row.doc_id), r.kept_text) for r in found)
    first = [t for i, t in kept if i == "None" and other in t]
    assert [t for i, t in kept if i != "None"] == [f"{line}\nx", "and only here, once", "and only here, once", "only here, only once"]
    assert len(found) == len(rows) and len(first) == 1 and ("None", "") in kept


def test_no_documents_have_no_components(no_docs):
    assert similar_documents(no_docs).count() == 0


def test_block_links_reach_the_smallest_id():
    ids, text = np.array([9, 4, 7, 5]), prose(3, 50)
    a, b = linked_in_block(ids, [text, text, "something else entirely", text], 3, 90)
    assert sorted(zip(a.tolist(), b.tolist())) == [(5, 4), (9, 4)]


def test_block_links_follow_chains():
    """Of four texts only 1 and 2, 2 and 3, and 0 and 3 are near copies."""
    words = [f"w{i}" for i in range(130)]
    texts = [" ".join(words[start:start + 100]) for start in (0, 30, 20, 10)]
    a, b = linked_in_block(np.arange(4), texts, 1, 80)
    assert sorted(zip(a.tolist(), b.tolist())) == [(1, 0), (2, 0), (3, 0)]


@pytest.mark.parametrize("missing, links", [(0, [(1, 0)]), (1, [])])
def test_block_threshold_is_exact_for_long_texts(missing, links):
    """The texts share 17 of 20 words of their union, or one word less than that."""
    common, own = 17 * 5337 - missing, 3 * 5337 + missing
    words = [f"w{i}" for i in range(common + own)]
    a, b = linked_in_block(np.arange(2), [" ".join(words), " ".join(words[:common])], 1, 85)
    assert list(zip(a.tolist(), b.tolist())) == links


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 60)] + [(3, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(20, 60)}
