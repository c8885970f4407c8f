"""Spelling variants against comparing all pairs of words."""

import random
import re
from collections import Counter

import pytest

from tidewater.llm import spelling


def one_apart(a, b):
    """Whether one inserted, deleted or replaced character turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(counts, times=10):
    near = {word: [x for x in counts if one_apart(word, x)] for word in counts}
    form = {}
    for word, some in near.items():
        best = min(some, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= times * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {word: (form[word], root(word), counts[word], len(near[word]), counts.get(form[word])) for word in counts}


def result(vocabulary):
    rows = spelling.spelling_variants(vocabulary).collect()
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("state_words, open_letters", [(20_000, 32), (2, 32), (20_000, 2), (1, 1)])
def test_forms_equal_all_pairs(spark, monkeypatch, state_words, open_letters):
    monkeypatch.setattr(spelling, "STATE_WORDS", state_words)
    monkeypatch.setattr(spelling, "OPEN_LETTERS", open_letters)
    random.seed(7)
    words = {"".join(random.choices("abé", k=random.randrange(1, 7))) for _ in range(150)}
    words |= {"a" * k for k in range(1, 90)} | {"harbour", "harbor", "harbours", "arbour", "hxrbour", "漢字\U0001f600a", "漢字\U0001f600"}
    counts = {word: random.choice([1, 1, 2, 10, 11, 100, 1000, 10_000, 100_000]) for word in words}
    assert result(spark.createDataFrame(list(counts.items()), "word string, n long")) == expected(counts)


def test_words_of_texts(spark):
    texts = [None, "", "Harbour harbour\nHARBOUR? ÉLÈVESÀ élèvesà x÷abcde_harbourharbour", "harbour1harbour", "ÉLÈVESÀ漢harbour", "Ãharbour", "short once lonelyword", "y" * 5000 + " " + "y" * 5000]
    counts = Counter()
    for text in texts:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        counts.update(word for word in re.findall("[a-zÀ-ÿ]+", lower) if len(word) >= 7)
    docs = spark.createDataFrame([(t, 1) for t in texts], "body string, n int")
    assert {r.word: r.n for r in spelling.count_words(docs, "body").collect()} == {x: n for x, n in counts.items() if n > 1}


def test_empty_table(spark):
    assert spelling.spelling_variants(spelling.count_words(spark.createDataFrame([], "text string"))).count() == 0
