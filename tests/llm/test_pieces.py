"""Piece ids and decoded texts against the library on whole texts."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidewater.llm import pieces

ODD = [
    None, "", " ", "  ", "a", " a", "a ", "a  b ", "\n", " \n \n", "a\tb", "▁a", "a▁b ▁", "é漢\U0001f600 \U0001f600x", "\x00 \x00",
    "<s> </s><unk> <0x0A>", "ⅷ", "﻿ x", "é", "�", "  　x", "x" * 5000, " " * 300, "12 345,67 don't",
]


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))


def check(spark, processor, texts):
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "key int, body string, ids int")
    model = pieces.read_model()
    found = pieces.decode_ids(pieces.encode_texts(docs, model, "key", "body"), model).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = processor.encode(texts[row.key] or "")
        assert row.ids == ids and row.decoded == (processor.decode(ids) if ids else "")


@pytest.mark.parametrize("table_words", [500_000, 3])
def test_ids_equal_the_librarys(spark, processor, monkeypatch, table_words):
    monkeypatch.setattr(pieces, "TABLE_WORDS", table_words)
    random.seed(3)
    parts = [*[x for x in ODD if x], "the ", "The", " of", "élève ", "\n", "  ", "9", "ing"]
    check(spark, processor, ODD + ["".join(random.choices(parts, k=random.randrange(1, 40))) for _ in range(200)] + ["long word " * 40_000])


def test_digests_of_sample(spark, sf0001, processor):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    found = pieces.run_piece_round_trip(spark, sf0001).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = processor.encode(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((processor.decode(ids) if ids else "").encode()).hexdigest()


def test_empty_table_and_unfit_ids(spark):
    model = pieces.read_model()
    assert pieces.encode_texts(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0
    lists = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert [r.decoded for r in pieces.decode_ids(lists, model).collect()] == ["", ""]
    copies = spark.createDataFrame([(None, "a b")] * 2, "doc_id string, text string")
    assert pieces.encode_texts(copies, model).select(F.size("ids")).collect() == [(2,), (2,)]
