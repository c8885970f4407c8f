"""Groups of near-duplicates against comparing all pairs."""

import random

import numpy as np
import pytest

from tidewater.llm import near_duplicates as nd
from tidewater.llm.components import smallest_reachable


def shingles(text):
    words = ("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")).split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows, percent):
    sets = [(k, shingles(t)) for k, t in rows]
    least = {k: k for k, _ in rows}
    links = [(a, b) for a, s in sets for b, t in sets if a < b and s and 100 * len(s & t) >= percent * len(s | t)]
    for _ in range(len(rows)):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return {k: (len(s), least[k], least[k] == k) for k, s in sets}


def variants(count, edits, words=120):
    """Copies of one text, each with some words of its own (made up for the test)."""
    base = [f"w{random.randrange(10**6)}" for _ in range(words)]
    for _ in range(count):
        copy = list(base)
        for at in random.sample(range(words), random.choice(edits)):
            copy[at] = f"x{random.randrange(10**6)}"
        yield " ".join(copy)


@pytest.mark.parametrize("block, percent", [(1024, 85), (7, 85), (7, 80)])
def test_groups_equal_all_pairs(spark, monkeypatch, block, percent):
    monkeypatch.setattr(nd, "BLOCK", block)
    random.seed(5)
    texts = [None, "", "  ", "a", "A", "a b c", "a b c d", "a b c d e", "A  b\nc d e", "a b " * 500]
    texts += [t for _ in range(6) for t in variants(5, [0, 1, 2])] + list(variants(60, [0, 1, 2, 3, 5, 8]))
    texts += [t.upper() for t in variants(3, [0])] + ["long " + " ".join(map(str, range(30000)))] * 2
    chain = [str(k) for k in range(200)]
    texts += [" ".join(chain[k : k + 120]) for k in range(0, 80, 8)]
    random.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, component long")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in nd.near_duplicates(docs, min_percent=percent).collect()}
    assert found == expected(rows, percent)


def test_empty_table_and_sketch_agreement(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    sets = [np.arange(1, 301, dtype=np.uint64), np.arange(31, 331, dtype=np.uint64), np.arange(7, 8, dtype=np.uint64)]
    sketch = nd.sketches(np.concatenate(sets), np.array([0, 300, 600, 601]), 1024)
    assert (sketch != np.uint64(2**64 - 1)).all()
    assert abs((sketch[0] == sketch[1]).mean() - 270 / 330) < 0.05


def test_rows_without_an_id_stay(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f")], "doc_id long, text string")
    found = sorted(nd.near_duplicates(docs).collect(), key=str)
    assert [(r.doc_id, r.component_id, r.kept) for r in found] == [(3, 3, True), (4, 3, False), (None, None, True), (None, None, True)]
    assert sorted(map(str, (r.doc_id for r in nd.drop_near_duplicates(docs).collect()))) == ["3", "None", "None"]


def test_links_grow_with_the_members(spark, monkeypatch):
    """Copies of one text whose similarities lie around the limit (made up for the test)."""
    links = []

    def counted(some):
        links.append(some.count())
        return smallest_reachable(some)

    monkeypatch.setattr(nd, "smallest_reachable", counted)
    random.seed(8)
    for count in (200, 800):
        texts = list(enumerate(variants(count, [1, 2], words=110)))
        docs = spark.createDataFrame(texts, "doc_id long, text string")
        found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in nd.near_duplicates(docs).collect()}
        assert found == expected(texts, 85)
        assert links[-1] <= 8 * count
