"""Scores against sums over tokens; the model's probabilities sum to one and beat plain counts."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tidewater.llm import scoring


def tokens(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def plain_model(training):
    """Log10 probability of a token after the tokens before it, by plain loops over the token lists of `training`."""
    counts = Counter(x for text in training for x in text)
    codes = {x: int(scoring.w.hashes(scoring.w.words_of(pa.array([x]))).view(np.int64)[0]) for x in counts if x}
    top = {x: k for k, x in enumerate(sorted(sorted(codes, key=lambda x: (-counts[x], codes[x]))[: scoring.CONTEXTS - 2], key=lambda x: codes[x] % 2**64), 2)}

    def context(before):
        return next((top[x] for x in reversed(before) if x in top), 0)

    follows = {}
    for text in training:
        last = 0
        for x in text:
            follows.setdefault(x, Counter())[last] += 1
            last = top.get(x, last)
    kind = {None: 0} | top
    for x in codes.keys() - top.keys():
        kind[x] = 1 if counts[x] < scoring.LEAST_COUNT else scoring.CONTEXTS + min(follows[x], key=lambda c: (-follows[x][c], c))
    pairs, mass = np.zeros((scoring.CONTEXTS, 2 * scoring.CONTEXTS)), Counter({1: 0.5})
    for x, found in follows.items():
        mass[kind[x]] += counts[x] + 0.5
        for c, n in found.items():
            pairs[c, kind[x]] += n
    used = sorted(mass)
    table = scoring.fit_log_bilinear(pairs[:, used])
    assert np.allclose((10.0**table).sum(axis=1), 1, atol=1e-3)
    column = {c: k for k, c in enumerate(used)}

    def chance(x, before):
        c = kind.get(x, 1)
        return table[context(before), column[c]] + (math.log10((counts[x] + 0.5) / mass[c]) if x else 0)

    return chance


@pytest.mark.parametrize("block", [1_500_000, 500])
def test_scores(spark, sf0001, monkeypatch, block):
    monkeypatch.setattr(scoring, "BLOCK_WORDS", block)
    texts = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    texts += [None, "", "\n", "Never Seen-before ÉÀ", "the " * 3000]
    docs = spark.createDataFrame([(t, k, "x") for k, t in enumerate(texts)] + [("", 200, "x")], "text string, doc_id long, word string")
    out = {k: zlib.crc32(str(k).encode()) % 5 == 1 for k in range(len(texts))}
    counts = Counter(x for k, t in [*enumerate(texts), (200, "")] if not out[k] for x in tokens(t))
    total = sum(counts.values())
    chance = plain_model([tokens(t) for k, t in [*enumerate(texts), (200, "")] if not out[k]])
    rows = scoring.score_texts(docs).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        found = tokens(texts[r.doc_id])
        base = sum(math.log10((counts[x] + 0.5) / (total + 0.5 * (len(counts) + 1))) for x in found)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (out[r.doc_id], len(found), sum(counts[x] > 0 for x in found), total)
        assert r.base_score == pytest.approx(base, abs=1e-6)
        if len(found) < 1000:
            assert r.score == pytest.approx(sum(chance(x, found[:k]) for k, x in enumerate(found)), rel=1e-3, abs=1e-2)
    real = [r for r in rows if r.held_out and r.doc_id < 200]
    assert sum(r.score for r in real) > sum(r.base_score for r in real)


def test_model_is_normalised_and_learns_pairs():
    pairs = np.array([[0, 90, 10], [50, 0, 50], [80, 20, 0]]) * 100
    table = 10.0 ** scoring.fit_log_bilinear(pairs)
    assert np.allclose(table.sum(axis=1), 1, atol=1e-4)
    assert np.allclose(table, pairs / pairs.sum(axis=1, keepdims=True), atol=0.1)


def test_empty_table(spark):
    assert scoring.score_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
