"""Removed passages against a plain search of all windows."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidewater.llm import repeats


def expected(rows):
    seen, out = set(), {}
    for key, text in sorted(rows, key=lambda r: r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        kept = [x for i, x in enumerate(words) if i not in gone]
        out[key] = len(words), len(gone), hashlib.sha256(" ".join(kept).encode()).hexdigest(), kept
    return out


@pytest.mark.parametrize("shard", [1000, 3])
def test_removed_words_equal_plain_search(spark, monkeypatch, shard):
    monkeypatch.setattr(repeats, "SHARD_SEGMENTS", shard)
    random.seed(11)
    fresh = lambda n: " ".join(f"w{random.randrange(10**5)}é" for _ in range(n))
    passages = [fresh(n) for n in (19, 20, 21, 40, 90)]
    texts = [None, "", " \n", "short", "ab " * 19, "ab " * 20, "ab " * 21, "ab cd " * 60, passages[4], passages[4].replace(" ", "\n")]
    for _ in range(60):
        parts = [fresh(random.choice([0, 3, 30])) for _ in range(3)]
        parts.insert(random.randrange(3), random.choice(passages))
        parts.insert(random.randrange(3), " ".join(random.choice(passages).split()[random.randrange(30) :]))
        texts.append(random.choice([" ", "\n\t"]).join(parts))
    texts += [texts[20], texts[30] + " more", " ".join(random.choice("ab") for _ in range(3000))]
    random.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(t, k, "x") for k, t in rows] + [(texts[9], 9, "x")], "text string, doc_id long, spans string")
    want = expected(rows)
    report = repeats.repeat_report(docs).collect()
    assert len(report) == len(rows) + 1
    for row in report:
        assert (row.n_words, row.n_removed, row.kept_sha256) == want[row.doc_id][:3], rows[row.doc_id]
    cut = repeats.cut_repeats(docs)
    assert cut.schema == docs.schema
    left = {r.doc_id: r.text for r in cut.collect()}
    assert left.keys() == {k for k, x in want.items() if x[3] or not x[0]}
    for k, text in left.items():
        assert (text or "").split() == want[k][3]
        assert want[k][1] or text == texts[k]


def test_segments_of_a_hot_anchor_are_spread(spark, monkeypatch):
    monkeypatch.setattr(repeats, "HOT_SHARE", 0.2)
    rows = [(7, k % 2, k, 0, 1) for k in range(4000)] + [(k // 2, 5, k, 3, 1) for k in range(100, 2100)] + [(-k, 1, k, 9, 1) for k in range(1, 50)]
    segments = spark.createDataFrame(rows, "anchor long, segment long, id long, start int, n int")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = repeats.recurring_segments(segments, "repeats").withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sorted(r[:7] for r in found) == sorted([(*r, r[0] == 7, r[0] == 7) for r in rows[:6000]])
    tasks = Counter(r.task for r in found)
    assert len(tasks) > 4 and max(tasks.values()) < 2 * len(found) / len(tasks)


def test_empty_table(spark):
    assert repeats.repeat_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
