"""Contamination hits against a plain search of every window."""

import hashlib
import random
import re

import tidewater.llm.decontamination as d

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    words, hit, found = split(text), set(), set()
    for item, phrase in items:
        phrase = split(phrase)
        size = min(13, len(phrase))
        for k in range(len(phrase) - size + 1) if size else ():
            for i in range(len(words) - size + 1):
                if words[i : i + size] == phrase[k : k + size]:
                    hit.update(range(i, i + size))
                    found.add(str(item) if item is not None else "")
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words)


def test_hits_equal_plain_search(spark, monkeypatch):
    random.seed(3)
    some = lambda n: " ".join(random.choice("ab ba cé d1 E, -f- g".split()) for _ in range(n))
    items = [(k, some(random.choice([2, 5, 13, 14, 30]))) for k in range(12)] + [(3, some(20)), (None, "zz yy"), (40, None), (41, " .. "), (42, "zz yy")]
    texts = [None, "", " ", "ZZ! yy", "zz", items[0][1]] + [some(random.choice([1, 12, 60])) for _ in range(40)]
    texts += [f"{some(30)} {random.choice(items[:12])[1]} {some(25)}" for _ in range(40)] + [some(5000) + items[4][1], "new words only " * 300 + "zz yy"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)] + [(3, "ZZ! yy", None)], "doc_id long, text string, hits string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = {k: expected(t, items) for k, t in enumerate(texts)}
    for block in (1 << 20, 60):  # in one pass and in several
        monkeypatch.setattr(d, "BLOCK_BYTES", block)
        rows = d.contamination_report(docs, benchmark).collect()
        assert len(rows) == len(texts) + 1
        for row in rows:
            assert (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) == want[row.doc_id], texts[row.doc_id]
            assert sum(s.end - s.start for s in row.spans) == row.n_hit
    kept = d.drop_contaminated(docs, benchmark)
    assert kept.schema == docs.schema
    assert {row.doc_id for row in kept.collect()} == {k for k, x in want.items() if not x[4]}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert d.contamination_report(docs, none).first().n_hit == 0
    assert d.contamination_report(docs.limit(0), none).count() == 0
