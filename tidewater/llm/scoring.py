"""Scoring of texts by a log-bilinear language model over the whole vocabulary of the corpus.

A word is predicted in two levels: its class first, then the word within its class. The
context is the last frequent word before it. Every frequent word has a class of its own; any
other word joins those that follow the same frequent word most often, which groups words by
language, topic and grammar. Spark counts all words and their contexts in all training
texts. The neural model gives each context and each class a vector; it learns by telling the
pairs seen from noise drawn from the class frequencies, and one product of the two matrices,
normalised by rows, holds its log-probabilities. Within a class, words share by their smoothed
counts, so every text has a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import words as w
from tidewater.llm.sampling import id_remainder
from tidewater.llm.tables import stored

# Contexts: the beginning of a text, and the most frequent words; number RARE stays unused there.
CONTEXTS = 512
# Classes: the end of a text, words too rare to tell their company, the frequent words, and from
# CONTEXTS on the other words by the context that they follow most often.
END, RARE = 0, 1
# Occurrences from which a word has a typical context.
LEAST_COUNT = 3
DIMENSIONS, NOISE = 32, 10
# Pull of the vectors towards 0, in pairs; keeps a small corpus from being learned by heart.
PRIOR = 5.0
# Words of text that are looked up together.
BLOCK_WORDS = 1_500_000


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in w.sliced(batches, "text"):
        found, counts = np.unique(w.hashes(w.words_of(batch.column("text"), lower=True)), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["word", "count"])


def _classes(codes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The class of each word; `frequent` holds the hashes of classes 2 and up, sorted."""
    if not len(frequent):
        return np.full(len(codes), RARE)
    at = np.minimum(np.searchsorted(frequent, codes), len(frequent) - 1)
    return np.where(frequent[at] == codes, at + 2, RARE)


def _steps(words: w.Words, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The context of every token and its class; each text starts and closes with an end."""
    ends = np.arange(len(words.counts)) + words.first[1:]
    tokens = np.full(len(classes) + len(ends), -1)
    tokens[ends] = END
    tokens[tokens < 0] = classes
    before = np.concatenate([[END], tokens[:-1]])
    return before[np.maximum.accumulate(np.where(before == RARE, 0, np.arange(len(before))))], tokens


def fit_log_bilinear(pairs: np.ndarray, steps: int = 200) -> np.ndarray:
    """Log10 of the probability of each class (column) in each context (row), from the counts of pairs.

    The noise-contrastive loss is taken in full: all pairs seen, weighted by their
    counts, against the expected noise, so no noise has to be drawn.
    """
    size = pairs.shape[1]
    total = max(pairs.sum(), 1)
    seen = (pairs / total).astype(np.float32)
    share = (pairs.sum(axis=0) + 0.5) / (total + 0.5 * size)
    noise = (NOISE * seen.sum(axis=1)[:, None] * share).astype(np.float32)
    random = np.random.default_rng(5)
    parts = [random.normal(0, 0.1, (n, DIMENSIONS)).astype(np.float32) for n in pairs.shape] + [np.log(share).astype(np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    offset = np.log(NOISE * share).astype(np.float32)
    for step in range(1, steps + 1):
        context, target, bias = parts
        real = 1 / (1 + np.exp(-np.clip(context @ target.T + bias - offset, -30, 30)))
        slope = seen * (1 - real) - noise * real
        slopes = slope @ target - PRIOR / total * context, slope.T @ context - PRIOR / total * target, slope.sum(axis=0)
        for part, (mean, square), found in zip(parts, moments, slopes, strict=True):
            mean += 0.1 * (found - mean)
            square += 0.01 * (found * found - square)
            part += 0.03 * (1 - step / (steps + 1)) * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    scores = parts[0] @ parts[1].T + parts[2]
    scores -= scores.max(axis=1, keepdims=True)
    return (scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / np.float32(np.log(10))


def _word_contexts(frequent: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of each word in each context; the end of a text counts as word 0 in class END."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.sliced(batches, "text"):
            words = w.words_of(batch.column("text"), lower=True)
            codes = w.hashes(words)
            before, at = _steps(words, _classes(codes, frequent.value))
            word = np.zeros(len(at), np.uint64)
            word[at != END] = codes
            order = np.lexsort((before, word))
            word, before, at = word[order], before[order], at[order]
            first = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (before[1:] != before[:-1])])) if len(word) else order
            columns = word[first].view(np.int64), at[first].astype(np.int32), before[first].astype(np.int32), np.diff([*first, len(word)])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["word", "class", "context", "count"])

    return count


def _vocabulary(training: DataFrame, frequent: Broadcast) -> DataFrame:
    """Every training word with its count, class and contexts; the end of a text is among them."""
    pairs = training.mapInArrow(_word_contexts(frequent), "word long, class int, context int, count long")
    # A word has at most CONTEXTS contexts. Rows of a word come together once, for both sums.
    pairs = pairs.repartition("word").groupBy("word", "class", "context").agg(F.sum("count").alias("n"))
    found = pairs.groupBy("word", "class").agg(
        F.sum("n").alias("count"), F.max_by("context", F.struct("n", -F.col("context"))).alias("typical"),
        F.collect_list(F.struct("context", "n")).alias("contexts"))
    joined = F.when((F.col("class") == RARE) & (F.col("count") >= LEAST_COUNT), F.col("typical") + CONTEXTS).otherwise(F.col("class"))
    return stored(found.select("word", "count", joined.alias("class"), "contexts"), "scoring")


def fit_classes(vocabulary: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The model's log10 probability of each class in each context, and log10 of each class's smoothed count.

    One more word stands for all unseen ones, among the rare. Classes without words are impossible.
    """
    pairs, masses = np.zeros((CONTEXTS, 2 * CONTEXTS)), np.zeros(2 * CONTEXTS)
    seen = vocabulary.select("class", F.explode("contexts").alias("c")).groupBy("c.context", "class").agg(F.sum("c.n").alias("n")).toArrow()
    pairs[seen["context"].to_numpy(), seen["class"].to_numpy()] = seen["n"].to_numpy()
    mass = vocabulary.groupBy("class").agg(F.sum(F.col("count") + 0.5).alias("mass")).toArrow()
    masses[mass["class"].to_numpy()] = mass["mass"].to_numpy()
    masses[RARE] += 0.5
    used = np.flatnonzero(masses)
    table = np.full(pairs.shape, -np.inf, np.float32)
    table[:, used] = fit_log_bilinear(pairs[:, used])
    return table, np.log10(np.where(masses > 0, masses, 1))


def score_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: id, `held_out`, token counts, and log10 probabilities under word counts (`base_score`) and the model (`score`).

    Words are split at white space, A-Z lower-cased; each text ends with one more
    token, and null texts have only that. Ids whose CRC-32 modulo 5 is 1 are held
    out of training. `n_known` counts the tokens seen in training, `train_tokens`
    all tokens there. Words are told apart by 64-bit hashes.
    """
    context = docs.sparkSession.sparkContext
    held_out = id_remainder(id_column, 5) == 1
    rows = docs.select(F.col(id_column).alias("id"), held_out.alias("held_out"), F.col(text_column).alias("text"))
    training = rows.where("not held_out").select("text")
    counts = training.mapInArrow(_word_counts, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))
    top = counts.orderBy(F.desc("count"), "word").limit(CONTEXTS - 2).collect()
    frequent = context.broadcast(np.sort(np.array([r[0] for r in top], np.int64).view(np.uint64)))
    vocabulary = _vocabulary(training, frequent)
    texts = vocabulary.where(F.col("class") == END).select(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    kinds, tokens = vocabulary.agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0))).first()
    whole = tokens + 0.5 * (kinds + 1)
    model = context.broadcast((frequent.value, *fit_classes(vocabulary)))

    blocks = 1 + tokens // BLOCK_WORDS
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id", F.length("text")), F.lit(blocks))).repartition("block")
    # All columns of the texts go along, so that both sides of the join share one shuffle of them.
    wanted = dealt.mapInArrow(_block_words, "block long, word long").join(vocabulary.where(F.col("class") != END).drop("contexts"), "word")

    def score(texts_: pa.Table, known: pa.Table) -> pa.Table:
        frequent, table, masses = model.value
        order = np.argsort(known["word"].to_numpy().view(np.uint64))
        names, often, kinds_ = (known[x].to_numpy()[order] for x in ("word", "count", "class"))
        names = names.view(np.uint64)
        out = []
        for batch in w.sliced(iter(texts_.to_batches()), "text"):
            words = w.words_of(batch.column("text"), lower=True)
            codes = w.hashes(words)
            at = np.minimum(np.searchsorted(names, codes), max(len(names) - 1, 0))
            seen = names[at] == codes if len(names) else np.zeros(len(codes), bool)
            count, classes = np.zeros(len(codes), np.int64), np.full(len(codes), RARE)
            count[seen], classes[seen] = often[at[seen]], kinds_[at[seen]]
            base = np.log10(count + 0.5)
            before, now = _steps(words, _classes(codes, frequent))
            now[now != END] = classes
            ends = words.first + np.arange(len(words.first))
            scores = w.sums(table[before, now].astype(float), ends) + w.sums(base - masses[classes], words.first)
            end = np.log10((texts + 0.5) / whole)
            out.append(pa.RecordBatch.from_arrays(
                [
                    batch.column("id"), batch.column("held_out"), pa.array(words.counts + 1), pa.array(w.sums(count > 0, words.first) + (texts > 0)),
                    pa.array(np.full(len(batch), tokens)), pa.array(w.sums(base - np.log10(whole), words.first) + end), pa.array(scores),
                ],
                schema=result,
            ))
        return pa.Table.from_batches(out, result)

    kind = dict(rows.dtypes)["id"]
    result = pa.schema([("id", rows.limit(0).toArrow().schema.field("id").type), ("held_out", pa.bool_()), *((x, pa.int64()) for x in ("n_tokens", "n_known", "train_tokens")), ("base_score", pa.float64()), ("score", pa.float64())])
    scored = dealt.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(
        score, f"id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    return scored.withColumnRenamed("id", id_column)


def _block_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each block of texts."""
    found: dict[int, list[np.ndarray]] = {}
    for batch in w.sliced(batches, "text"):
        words = w.words_of(batch.column("text"), lower=True)
        codes, block = w.hashes(words), batch.column("block").to_numpy()[words.text_of]
        for k in np.unique(block):
            held = found.setdefault(int(k), [])
            held.append(np.unique(codes[block == k]))
            if len(held) > 8:
                held[:] = [np.unique(np.concatenate(held))]
    for k, held in found.items():
        distinct = np.unique(np.concatenate(held)).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(distinct), k)), pa.array(distinct)], ["block", "word"])


def run_text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probabilities of every document."""
    return score_texts(spark.read.parquet(f"{root}/documents.parquet"))
