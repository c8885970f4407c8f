"""Toxicity by a support vector machine over a gapped subsequence kernel of words.

Two words are alike if they share many three-letter subsequences, of which wider
ones count less; so inserted characters and new endings change little. The
machine is fitted on Nyström coordinates of landmark words. As the kernel is an
inner product of explicit subsequence weights, the fitted machine folds into one
weight per subsequence, and a text is scored by its worst word.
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
from tidewater.llm.tables import stored

# Labelled texts that the machine is fitted on, at most about this many.
SAMPLE = 8000
LANDMARKS = 600
# Words, and bytes of words, whose features are held at once while fitting.
BLOCK, BLOCK_BYTES = 512, 1 << 18
# Times that the machine is fitted anew on the worst word of each text.
ROUNDS = 3
# A word that marks toxic texts is so many times as frequent there as in the others.
LEAST_RATIO = 4
# Letters that may lie between two of a subsequence, and what each of them costs.
MAX_GAP, DECAY = 2, 0.5
SYMBOLS = 64
TOXIC_FROM = 0.7

# Symbols: 1 begins a word; letters, and digits often put for letters; other digits and punctuation are gaps.
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[97:123] = _SYMBOL[65:91] = np.arange(2, 28)
for _digit, _letter in zip(b"013457@$", b"oieastas", strict=True):
    _SYMBOL[_digit] = _SYMBOL[_letter]
_SYMBOL[128:] = 28 + np.arange(128) % 32


class ToxicityModel(NamedTuple):
    """A weight per subsequence, the machine's offset, and slope and level of the final logistic curve."""

    weights: np.ndarray
    offset: float
    slope: float
    level: float


def _subsequences(words: w.Words) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pair of gaps: word, number and weight of the subsequences with these gaps."""
    sizes = words.ends - words.starts + 1
    first = np.cumsum(sizes) - sizes
    word_of = np.repeat(np.arange(len(sizes)), sizes)
    source = np.arange(len(word_of)) - first[word_of] + words.starts[word_of] - 1
    symbols = np.where(np.arange(len(word_of)) == first[word_of], 1, _SYMBOL[words.data[np.maximum(source, 0)]] if len(words.data) else 1)
    for one in range(1, MAX_GAP + 2):
        for two in range(1, MAX_GAP + 2):
            span = one + two
            if len(symbols) > span:
                a, b, c = symbols[:-span], symbols[one : len(symbols) - two], symbols[span:]
                good = np.flatnonzero((a > 0) & (b > 0) & (c > 0) & (word_of[:-span] == word_of[span:]))
                yield word_of[good], (a[good] * SYMBOLS + b[good]) * SYMBOLS + c[good], DECAY ** (span - 2)


def _lengths(words: w.Words) -> np.ndarray:
    total = np.zeros(len(words.starts))
    for word, _, weight in _subsequences(words):
        total += np.bincount(word, minlength=len(total)) * weight**2
    return np.sqrt(np.maximum(total, 1))


def _features(words: pa.Array) -> Iterator[np.ndarray]:
    """A row of scaled subsequence weights per word, over hashed subsequences (for fitting only), in blocks of words."""
    for batch in w.sliced([pa.RecordBatch.from_arrays([words], ["word"])], "word", BLOCK_BYTES, BLOCK):
        block = w.words_of(batch.column("word"))
        out = np.zeros((len(block.starts), SYMBOLS**2), np.float32)
        for word, number, weight in _subsequences(block):
            np.add.at(out, (word, _folded(number)), np.float32(weight))
        out /= _lengths(block)[:, None].astype(np.float32)
        yield out


def _folded(numbers: np.ndarray) -> np.ndarray:
    return (w.mix(numbers.astype(np.uint64)) % np.uint64(SYMBOLS**2)).astype(np.int64)


def worst_words(texts: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, pa.Array]:
    """The largest margin of any word of each text, and that word; well below 0 and null without words."""
    words = w.words_of(texts)
    _, sample, which = np.unique(w.hashes(words), return_index=True, return_inverse=True)
    some = words._replace(starts=words.starts[sample], ends=words.ends[sample])
    margins, lengths = np.zeros((2, len(sample)))
    for word, number, weight in _subsequences(some):
        margins += np.bincount(word, model.weights[number] * weight, len(sample))
        lengths += np.bincount(word, minlength=len(sample)) * weight**2
    margins = margins / np.sqrt(np.maximum(lengths, 1)) + model.offset
    out = np.full(len(texts), -3.0)
    filled = np.flatnonzero(words.counts)
    if len(filled):
        out[filled] = np.maximum.reduceat(margins[which], words.first[filled])
    at = np.flatnonzero(margins[which] == out[words.text_of])
    text_of, first = np.unique(words.text_of[at], return_index=True)
    found: list[str | None] = [None] * len(texts)
    for text, word in zip(text_of, at[first], strict=True):
        found[text] = words.data[words.starts[word] : words.ends[word]].tobytes().decode()
    return out, pa.array(found, pa.string())


def fit_words(words: list[str], target: np.ndarray, cost: np.ndarray) -> ToxicityModel:
    """A linear machine with squared hinge loss over the Nyström coordinates of the words.

    `target` is 1 or -1 for each word, and `cost` its share of the loss; a word may stand on both sides.
    Only the coordinates are held for all words; their features are several times as wide.
    """
    texts = pa.array(words, pa.string())
    bad, good = np.flatnonzero(target > 0), np.flatnonzero(target < 0)
    random = np.random.default_rng(3)
    picked = np.concatenate([random.permutation(bad)[: LANDMARKS // 2], random.permutation(good)[: LANDMARKS // 2]])
    landmarks = np.concatenate(list(_features(texts.take(pa.array(picked)))))
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    some = values > 1e-4 * values[-1]
    root = vectors[:, some] / np.sqrt(values[some])
    axes = landmarks.T @ root
    points, done = np.ones((len(words), axes.shape[1] + 1)), 0  # the last column is for the offset
    for block in _features(texts):
        points[done : done + len(block), :-1] = block @ axes
        done += len(block)
    beta, offset = np.zeros(axes.shape[1]), 0.0
    ridge = 1e-4
    for _ in range(30):  # Newton steps over the words within the margin
        use = np.flatnonzero(target * (points @ np.append(beta, offset)) < 1)
        left, right = ridge * np.eye(points.shape[1]), np.zeros(points.shape[1])
        for start in range(0, len(use), BLOCK):
            rows = use[start : start + BLOCK]
            scaled = points[rows] * cost[rows][:, None]
            left += points[rows].T @ scaled
            right += scaled.T @ target[rows]
        new = np.linalg.solve(left, right)
        if np.allclose(new[:-1], beta, atol=1e-6):
            break
        beta, offset = 0.5 * beta + 0.5 * new[:-1], 0.5 * offset + 0.5 * new[-1]
    folded = landmarks.T @ (root @ beta)
    return ToxicityModel(folded[_folded(np.arange(SYMBOLS**3))], offset, 4.0, 0.0)


def _curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and level of the logistic curve that turns margins into probabilities, by damped Newton steps."""
    x, theta = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        slopes = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        theta += 0.5 * np.linalg.solve(slopes, x.T @ (labels - p) - 0.1 * theta)
    return float(theta[0]), float(theta[1])


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fits on the texts of `labelled` (id, text, label 0 or 1), each standing for its worst word.

    Which word is the worst isn't labelled, so the machine starts from words whose
    rate in toxic texts exceeds that in the others, and is then fitted anew on the
    worst word that it finds in each text.
    """
    sample = stored(balanced_sample(labelled, "label", SAMPLE, "id").dropDuplicates(["text"]).select("text", "label"), "toxicity")
    totals = {r[0]: r[1] for r in sample.groupBy("label").count().collect()}
    if len(totals) < 2:
        return ToxicityModel(np.zeros(SYMBOLS**3), 0.0, 1.0, 5.0 if 1 in totals else -5.0)
    found = sample.select("label", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([^\s.,;:!?]+)")))).alias("word"))
    words = found.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    share = totals[1] / (totals[0] + totals[1])
    both = F.col("toxic") + F.col("clean")
    # Log-likelihood ratio of the word's own share of toxic texts against that of all texts.
    surplus = sum(F.when(F.col(x) > 0, F.col(x) * F.log(F.col(x) / (both * part))).otherwise(0.0) for x, part in (("toxic", share), ("clean", 1 - share)))
    words = stored(words.withColumn("ratio", F.col("toxic") / totals[1] / ((F.col("clean") + 0.5) / totals[0])).withColumn("surplus", surplus), "toxicity")
    marked = words.where(f"ratio > {LEAST_RATIO} and toxic > 1").orderBy(F.desc("surplus"), "word").limit(1500).collect()
    # Chance alone gives one of n words a surplus of log(n) or so.
    chance = np.log(max(words.count(), 1)) + 2
    bad = [r.word for k, r in enumerate(marked) if r.surplus > chance or k < 3]
    plain = words.where(f"clean >= 1 and ratio <= {LEAST_RATIO}")
    good = [r.word for r in plain.orderBy(F.desc("clean"), "word").limit(1000).union(plain.orderBy(F.xxhash64("word")).limit(5000)).select("word").collect()]
    if not bad or not good:
        return ToxicityModel(np.zeros(SYMBOLS**3), 0.0, 1.0, float(np.log(totals[1] / totals[0])))
    model = fit_words([*bad, *good], np.repeat([1.0, -1.0], [len(bad), len(good)]), np.repeat([0.5 / len(bad), 0.5 / len(good)], [len(bad), len(good)]))
    for _ in range(ROUNDS):
        worst = sample.mapInArrow(_worst(model), "word string, margin double, label int").where("word is not null")
        worst = worst.groupBy("word", "label").count().orderBy("word", "label").collect()
        target = np.array([2.0 * r.label - 1 for r in worst] + [-1.0] * len(good))
        cost = np.array([r["count"] / totals[r.label] * (0.5 if r.label else 0.25) for r in worst] + [0.25 / len(good)] * len(good))
        if not (target > 0).any():
            break
        model = fit_words([r.word for r in worst] + good, target, cost)
    margins = sample.mapInArrow(_worst(model), "word string, margin double, label int").select("margin", "label").collect()
    slope, level = _curve(*np.array(margins, float).T)
    return model._replace(slope=slope, level=level)


def _worst(model: ToxicityModel):
    def worst(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.sliced(batches, "text"):
            margins, words = worst_words(batch.column("text"), model)
            yield pa.RecordBatch.from_arrays([words, pa.array(margins), batch.column("label")], ["word", "margin", "label"])

    return worst


def score_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> DataFrame:
    """Per row of `docs`: id, `held_out`, `score` from 0 to 1 and `predicted` (1 from a score of 0.7).

    Labels are learned only from ids whose CRC-32 modulo 3 is not 1; the others
    are held out. Null and blank texts score as texts without any bad word. An
    id labelled more than once is toxic if any of its labels says so.
    """
    held_out = id_remainder(id_column, 3) == 1
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), held_out.alias("held_out"))
    marks = labels.groupBy(F.col(id_column).alias("id")).agg(F.max(label_column).cast("int").alias("label")).where("label is not null")
    shared = docs.sparkSession.sparkContext.broadcast(fit_toxicity(_labelled(rows.where("not held_out"), marks)))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in w.sliced(batches, "text"):
            score = 1 / (1 + np.exp(-np.clip(model.slope * worst_words(batch.column("text"), model)[0] + model.level, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("held_out"), pa.array(score), pa.array((score >= TOXIC_FROM).astype(np.int32))],
                ["id", "held_out", "score", "predicted"],
            )

    kind = dict(docs.dtypes)[id_column]
    return rows.mapInArrow(predict, f"id {kind}, held_out boolean, score double, predicted int").withColumnRenamed("id", id_column)


def _labelled(texts: DataFrame, marks: DataFrame) -> DataFrame:
    """A sample of the labels joined to their texts; sampled first, so that few rows meet the texts."""
    chosen = balanced_sample(marks, "label", 2 * SAMPLE, "id")
    return texts.join(F.broadcast(chosen), "id").select("id", "text", "label")


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document."""
    return score_toxicity(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
