"""Spelling variants against brute force over made-up texts."""

import random
import re
from collections import Counter

import pytest

from shoplake.llm.spelling_variants import close_by_letters, near_words, one_edit_apart, spelling_variants


def plain_near(x, y):
    """One inserted, deleted or replaced letter, by trying all places."""
    short, long = sorted((x, y), key=len)
    if len(short) == len(long):
        return sum(a != b for a, b in zip(x, y)) == 1
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(texts, least_length=7):
    """Misspelled words are made up for the test."""
    runs = (re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in Counter(runs).items() if len(w) >= least_length and c >= 2}
    near = {w: [v for v in n if plain_near(v, w)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return rows


def misspelled(rng, word):
    i, kind = rng.randrange(len(word)), rng.randrange(3)
    return word[:i] + ("" if kind == 0 else rng.choice("aeé×st")) + word[i + (kind < 2):]


def test_variants_against_brute_force(spark):
    rng = random.Random(6)
    right = ["Mountain", "mountains", "fountain", "garden", "évidence", "Straßenbahn", "lanterns", "lantern", "aaaaaaaa", "aaaaaaaaa", "interest", "interests"]
    texts = []
    for word in right:
        texts += [f"{word},{word.upper()} {word}" for _ in range(rng.choice([1, 8, 120, 900]))]
        wrong = misspelled(rng, word)
        texts += [f"{v}-{v}" for _ in range(rng.choice([1, 9])) for v in (wrong, misspelled(rng, wrong), misspelled(rng, word))]
    texts += [None, "", "漢字mountain漢字 naïveānaïvely", "x" * 3000, "x" * 3001 + " " + "x" * 3000 + " " + "x" * 3001, " ퟿ İstanbul istanbul̇ "]
    rng.shuffle(texts)
    found = spelling_variants(spark.createDataFrame([(t, 1) for t in texts], "text string, n long").repartition(3)).collect()
    expected = plain_variants(texts)
    assert set(map(tuple, found)) == expected and len(found) == len(expected)
    assert any(root not in (word, form) for word, form, root, *_ in expected)


def test_no_texts(no_docs):
    assert spelling_variants(no_docs).count() == 0


@pytest.mark.parametrize("rows", [3, 512])
def test_near_words_are_close_by_letters(rows):
    rng = random.Random(rows)
    words = sorted({"".join(rng.choice("abé") for _ in range(rng.randrange(1, 7))) for _ in range(300)})
    rng.shuffle(words)
    close = [(words[a], words[b]) for places in close_by_letters(words, rows) for a, b in zip(*(p.tolist() for p in places))]
    assert all(0 <= len(y) - len(x) <= 1 for x, y in close) and len(set(close)) == len(close)
    assert sorted(tuple(sorted(p)) for p in close if one_edit_apart(*p)) == sorted((x, y) for x in words for y in words if x < y and plain_near(x, y))
    assert not one_edit_apart("same", "same")


def test_words_that_share_most_letters_with_thousands(spark):
    """More words than a block holds differ in their last quarter only."""
    rng = random.Random(8)
    words = {"samewordsameword" * 2 + "".join(rng.choice("abc") for _ in range(rng.choice([8, 8, 9]))) for _ in range(4000)}
    found = {r.word: r.n_near for r in near_words(spark.createDataFrame([(w, 2) for w in words], "word string, n long")).collect()}
    changed = lambda w: ({w[:i] + c + w[i + 1:] for i in range(len(w)) for c in "abcdemorsw"} | {w[:i] + c + w[i:] for i in range(len(w) + 1) for c in "abcdemorsw"}
                         | {w[:i] + w[i + 1:] for i in range(len(w))}) - {w}
    assert found == {w: n for w in words if (n := len(changed(w) & words))} and len(words) > 2500
