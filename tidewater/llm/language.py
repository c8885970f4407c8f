"""Language identification by error-correcting output codes.

Every language has a codeword of bits. One linear classifier over hashed
letter trigrams predicts each bit, and the codeword with the smallest loss,
weighted by how reliable each bit proved, names the language. A text about as
close to a second codeword is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import words as w
from tidewater.llm.sampling import balanced_sample, id_remainder

GRAMS = 4096
# Labelled texts that the classifiers are fitted on, at most about this many.
SAMPLE = 4000
UNKNOWN = "und"
# Below this lead over the second codeword, a text is ambiguous.
CLEAR_LEAD = 0.2


class LanguageModel(NamedTuple):
    """languages[i] has codewords[i] of -1 and 1; weights: a column per bit; trust: a weight per bit."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


# Byte codes: letters stay, capitals (also those of Latin-1, whose second byte has its own range) are lowered, the rest is 0.
_CODES = np.arange(256, dtype=np.uint64)
_CODES[65:91] += 32
_CODES[[k for k in range(128) if not chr(k).isalpha()]] = 0


def trigram_features(texts: pa.Array) -> np.ndarray:
    """Per text, square roots of the shares of hashed trigrams; all 0 without letters."""
    data, bounds = w.text_bytes(texts)
    codes = _CODES[data]
    codes[1:][(data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)] += 32
    n = len(texts)
    counts = np.zeros((n, GRAMS), np.float32)
    if len(codes) > 2:
        grams = w.mix(codes[:-2] | codes[1:-1] << np.uint64(8) | codes[2:] << np.uint64(16)) % np.uint64(GRAMS)
        text_of = np.repeat(np.arange(n), np.diff(bounds))
        use = (text_of[2:] == text_of[:-2]) & ((codes[1:-1] > 0) | ((codes[:-2] > 0) & (codes[2:] > 0)))
        counts = np.bincount((text_of[2:] * GRAMS + grams.astype(np.int64))[use], minlength=n * GRAMS).reshape(n, GRAMS).astype(np.float32)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _codewords(count: int) -> np.ndarray:
    """Codewords far apart from each other, the best of many drawn."""
    bits = 15 if count <= 16 else int(10 * np.log2(count))
    random, best, most = np.random.default_rng(7), None, -1
    for _ in range(300 if count < 500 else 5):
        drawn = random.choice([-1, 1], (count, bits))
        apart = ((bits - drawn @ drawn.T) // 2 + bits * np.eye(count, dtype=int)).min()
        if apart > most and (count == 1 or (abs(drawn.sum(axis=0)) < count).all()):
            best, most = drawn, apart
    return drawn if best is None else best


def fit_language_model(features: np.ndarray, labels: list[str]) -> LanguageModel:
    """One logistic classifier per bit, by gradient descent with momentum."""
    languages = sorted(set(labels))
    codewords = _codewords(len(languages))
    target = codewords[np.searchsorted(languages, labels)].astype(np.float32)
    weights = np.zeros((GRAMS, target.shape[1]), np.float32)
    speed = np.zeros_like(weights)
    for _ in range(150):
        wrong = target / (1 + np.exp(np.clip(target * (features @ weights), -30, 30)))
        speed = 0.9 * speed + features.T @ wrong / len(features) * 10 - 1e-4 * weights
        weights += speed
    trust = ((features @ weights) * target > 0).mean(axis=0)
    return LanguageModel(languages, codewords, weights, trust / trust.sum())


def _fitted(texts: DataFrame) -> LanguageModel | None:
    """`texts` has columns id, text and label."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.sliced(batches, "text", rows=1024):
            found = [x.tobytes() for x in trigram_features(batch.column("text")).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column("label")], ["features", "label"])

    rows = balanced_sample(texts, "label", SAMPLE, "id").mapInArrow(features, "features binary, label string").collect()
    if not rows:
        return None
    return fit_language_model(np.stack([np.frombuffer(r[0], np.float16) for r in rows]).astype(np.float32), [r[1] for r in rows])


def _decoded(model: LanguageModel, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text: its language's number, the share of belief in it, and its lead over the second."""
    loss = np.stack([np.logaddexp(0, -margins * word) @ model.trust for word in model.codewords], axis=1)
    belief = np.exp(-len(model.trust) * (loss - loss.min(axis=1, keepdims=True)))
    belief /= belief.sum(axis=1, keepdims=True)
    ranked = np.sort(belief, axis=1)
    lead = ranked[:, -1] - (ranked[:, -2] if belief.shape[1] > 1 else 0)
    return belief.argmax(axis=1), ranked[:, -1], lead


def identify_languages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """Per row: id, `held_out`, `lang_pred`, `score` from 0 to 1 and `ambiguous`.

    The model learns from rows with a language whose id's CRC-32 is no multiple
    of 5; the others are held out. Texts that are null or have no letter are
    "und" with score 0, as are all texts where no row has a language.
    """
    held_out = id_remainder(id_column, 5) == 0
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), held_out.alias("held_out"), F.col(lang_column).alias("label"))
    shared = docs.sparkSession.sparkContext.broadcast(_fitted(rows.where("not held_out").select("id", "text", "label")))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in w.sliced(batches, "text", rows=1024):
            texts = batch.column("text")
            data, bounds = w.text_bytes(texts)
            plain = w.sums((_CODES[data] > 0) & (data < 128), bounds) > 0
            lettered = [bool(p) or any(map(str.isalpha, texts[k].as_py() or "")) for k, p in enumerate(plain)]
            if model is None:
                best, score, lead, lettered = *np.zeros((3, len(texts))), [False] * len(texts)
            else:
                best, score, lead = _decoded(model, trigram_features(texts) @ model.weights)
            names = [model.languages[k] if known else UNKNOWN for k, known in zip(best, lettered, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("held_out"), pa.array(names, pa.string()), pa.array(np.where(lettered, score, 0).astype(float)), pa.array((lead < CLEAR_LEAD) | ~np.array(lettered, bool))],
                ["id", "held_out", "lang_pred", "score", "ambiguous"],
            )

    kind = dict(docs.dtypes)[id_column]
    found = rows.select("id", "text", "held_out").mapInArrow(predict, f"id {kind}, held_out boolean, lang_pred string, score double, ambiguous boolean")
    return found.withColumnRenamed("id", id_column)


def run_language_identification(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document."""
    return identify_languages(spark.read.parquet(f"{root}/documents.parquet"))
