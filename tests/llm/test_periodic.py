"""Periodic runs against checking every stretch of words."""

import random
import time

from tidewater.llm import periodic


def plain_runs(words, least):
    """Every run, by growing each pair of equal words a period apart in both directions."""
    found = set()
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(least, 2 * period):
                found.add((start, length, period))
            start = end + 1
    stretch = {(s, n): min(p for s2, n2, p in found if (s2, n2) == (s, n)) for s, n, _ in found}
    return sorted((s, n, p) for s, n, p in found if stretch[s, n] == p and not any(
        q < p and p % q == 0 and s2 <= s and s + n <= s2 + n2 for s2, n2, q in found))


def random_words(size, letters):
    words = []
    while len(words) < size:
        part = random.choices(letters, k=random.randrange(1, 9))
        words += part * random.randrange(1, 5)
    return words[:size]


def test_runs_equal_plain_search():
    random.seed(11)
    for _ in range(600):
        words = random_words(random.randrange(0, 70), range(random.choice([1, 2, 3, 6])))
        for least in (2, 5, 12):
            assert periodic.runs_of(words, least) == plain_runs(words, least), words


def test_texts_and_collapsed_words(spark):
    random.seed(12)
    texts = [None, "", " \n", "a", "a " * 11, "a " * 12, "\ta b\n" * 6 + "c", "x y z " * 4 + " x", "é ü ü " * 9]
    texts += [" ".join(random_words(random.randrange(20, 300), ["a", "b", "cc", "é", "dd", "eee"])) for _ in range(150)]
    texts += ["one text " + "and its words " * 30_000]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)] + [(3, "a", 0)], "key long, body string, runs int")
    rows = periodic.periodic_runs(docs, "key", "body").collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = texts[row.key] or ""
        words = [x for x in "".join(" " if x in "\t\n\v\f\r" else x for x in text).split(" ") if x]
        expected = plain_runs(words, 12) if len(words) < 1000 else [(2, 90_000, 3)]
        assert [tuple(run) for run in row.runs] == expected
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(x for i, x in enumerate(words) if i not in dropped)


def test_digests(spark):
    docs = spark.createDataFrame([(1, "a b " * 6 + "c " * 12), (2, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in periodic.run_digests(periodic.periodic_runs(docs)).collect()}
    assert tuple(found[1])[1:6] == (2, 0, 12, 2, 6000) and tuple(found[2])[1:6] == (0, None, None, None, None)
    assert found[2].runs_sha256 == found[2].collapsed_sha256 == __import__("hashlib").sha256(b"").hexdigest()


def test_empty_table(spark):
    assert periodic.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_time_grows_with_the_text():
    """A long text of one word, of a long period, and of nested repeats."""
    for words in ([0] * 60_000, list(range(20_000)) * 3, random_words(60_000, range(2))):
        start = time.process_time()
        periodic.runs_of(words)
        assert time.process_time() - start < 30
