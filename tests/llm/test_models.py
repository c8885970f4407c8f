"""Held-out accuracy of the language and toxicity models, and their odd rows."""

import random
import tracemalloc
import zlib

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm.language import identify_languages
from tidewater.llm.toxicity import fit_words, score_toxicity


def test_languages_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    odd = spark.createDataFrame([(-1, None, "en"), (-2, "", "en"), (-3, "12 !? —", None), (-3, "12 !? —", None)], docs.schema)
    rows = identify_languages(docs.union(odd).withColumn("score", F.lit("x"))).join(docs.select("doc_id", "lang"), "doc_id", "left").collect()
    assert len(rows) == docs.count() + 4
    held = [r for r in rows if r.doc_id >= 0 and zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert all(r.held_out for r in held) and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.lang == r.lang_pred for r in held) > 0.97 * len(held)
    assert all(r.lang_pred == "und" and r.score == 0 for r in rows if r.doc_id < 0)
    assert identify_languages(docs.withColumn("lang", F.lit(None).cast("string"))).where("lang_pred != 'und'").count() == 0
    assert identify_languages(docs.limit(0)).count() == 0


def test_altered_insults_of_held_out_texts(spark):
    """Invented sentences and invented insults."""
    random.seed(8)
    plain = ["".join(random.choice(["ba", "ri", "ton", "les", "mu", "ka"]) for _ in range(random.choice([1, 2, 3]))) for _ in range(300)]
    insults = ["grubnix", "zwolpig", "vyxhead"]
    texts, labels = [], []
    for k in range(900):
        words = random.choices(plain, k=20)
        if k % 4 == 0:
            insult = random.choice(insults)
            at = random.randrange(2, 5)
            words.insert(random.randrange(20), random.choice([insult, insult[:at] + "-" + insult[at:], insult.upper() + "!"]))
        texts.append((k, " ".join(words)))
        labels.append((k, int(k % 4 == 0)))
    docs = spark.createDataFrame([*texts, (-1, None), (-2, ""), (-2, "")], "doc_id long, text string").withColumn("label", F.lit(1))
    marks = spark.createDataFrame([*labels, (5, None), (10**6, 1)], "doc_id long, toxic int")
    rows = score_toxicity(docs, marks).collect()
    assert len(rows) == 903 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id >= 0]
    assert {r.doc_id for r in held} == {k for k in range(900) if zlib.crc32(str(k).encode()) % 3 == 1}
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held) > 0.97 * len(held)
    assert all(r.predicted == 0 for r in rows if r.doc_id < 0)
    assert score_toxicity(docs, marks.limit(0)).where("predicted = 1").count() == 0
    assert score_toxicity(docs.limit(0), marks).count() == 0


def test_rare_insults_and_insults_quoted_in_clean_texts(spark):
    """Invented sentences and insults; some texts that aren't toxic quote one."""
    random.seed(9)
    plain = ["".join(random.choice(["ba", "ri", "ton", "les", "mu", "ka"]) for _ in range(random.choice([1, 2, 3]))) for _ in range(300)]
    rows, rare, quoting = [], set(), set()
    for k in range(1200):
        words = random.choices(plain, k=20)
        if k % 4 == 0:
            words[random.randrange(20)] = "wexphod" if k % 80 == 0 else random.choice(["grubnix", "zwolpig"])
            rare |= {k} if k % 80 == 0 else set()
        elif k % 50 == 1:
            words[3] = ["grubnix", "zwolpig"][k % 100 == 1]
            quoting.add(k)
        rows.append((k, " ".join(words), int(k % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    held = [r for r in score_toxicity(docs.drop("toxic"), docs.drop("text")).collect() if r.held_out and r.doc_id not in quoting]
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held) > 0.97 * len(held)
    assert all(r.predicted for r in held if r.doc_id in rare) and any(r.doc_id in rare for r in held)


def test_fitting_words_never_holds_all_their_features():
    """Invented words; 10,000 rows of 4,096 features would take 164 MB."""
    random.seed(4)
    words = ["".join(random.choices("abcdefghijklmnopqrstuvwxyz", k=random.randrange(3, 12))) for _ in range(10_000)]
    target = np.where(np.arange(len(words)) % 4 == 0, 1.0, -1.0)
    tracemalloc.start()
    try:
        fit_words(words, target, np.full(len(words), 1 / len(words)))
        assert tracemalloc.get_traced_memory()[1] < 160e6
    finally:
        tracemalloc.stop()
