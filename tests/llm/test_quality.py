"""Quality measures against a plain per-text computation."""

import re
from collections import Counter

from pyspark.sql import types as T

from tidewater.llm.quality import keep_good_documents, measure_quality

SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("kept", T.StringType())])
PROSE = " ".join(f"word{i * i % 97}x{i}" for i in range(60))

# Texts made up for the test.
TEXTS = [
    None, "", " \n\t ", "one", "a b c d e f g h i j", PROSE, PROSE + "\n" + PROSE, "x\ny\nx\nx \n\n\nx", "é ü ñ 漢字 #*$%&|<> z" * 3,
    "same line here\n" * 8, PROSE + " end", "a b c d e " * 40, "w " * 2000, PROSE + " " + PROSE[:40], "*** " * 30 + PROSE,
]


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    hit = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 10 or 100 * len(hit) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit), failed


def test_measures_equal_plain_computation(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)] + [(5, PROSE, None)], SCHEMA)
    rows = measure_quality(docs).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        assert tuple(row[1:7]) == expected(TEXTS[row.doc_id]), TEXTS[row.doc_id]
        assert not (row.base_failed and row.kept)
    kept = {row.doc_id for row in rows if row.kept}
    assert {5, 10} <= kept and not kept & {0, 1, 6, 9, 11, 12, 14}
    filtered = keep_good_documents(docs)
    assert filtered.schema == docs.schema
    assert {row.doc_id for row in filtered.collect()} == kept


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert measure_quality(docs).count() == 0 == keep_good_documents(docs).count()
