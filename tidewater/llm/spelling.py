"""Spelling variants: words that differ by one character, grouped under their common form.

The vocabulary is composed with a one-edit transducer and with itself. An edit lies in
one half of a word and leaves the other half alone, so every word enters one composition
per half, whose initial state stands for the untouched rest; those states share the work
out. Where too many words share an initial state, or their open part is long, that part is
halved again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm import words as w
from tidewater.llm.tables import stored, whole_groups

LEAST_LETTERS = 7
LEAST_COUNT = 2
# A word belongs to a near one that is this many times as frequent.
TIMES = 10
# Words that share an initial state, and letters of their open part, at most.
STATE_WORDS = 20_000
OPEN_LETTERS = 32

_LATIN = 0xC3  # first byte of the characters from U+00C0 to U+00FF in UTF-8
_LETTERS = w.separators((0x41, 0x5A), (0x61, 0x7A), (_LATIN, _LATIN))


def count_words(docs: DataFrame, text_column: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """`word` and its number of occurrences `n`, over all texts.

    Words are runs of A-Z, a-z and the characters from U+00C0 to U+00FF, with A-Z
    lower-cased; shorter and rarer ones are left out. Null texts have none.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.sliced(batches, "text"):
            data, texts = w.text_bytes(batch.column("text"), lower=True)
            inside = _LETTERS[data]
            inside[1:] |= data[:-1] == _LATIN
            inside = np.concatenate([[False], inside, [False]])
            edge = np.zeros(len(data) + 1, bool)
            edge[texts] = True
            starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
            ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
            letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            long = letters[ends] - letters[starts] >= least_letters
            starts, ends = starts[long], ends[long]
            change = np.zeros(len(data) + 1, np.int8)
            change[starts] += 1
            change[ends] -= 1
            packed = data[np.cumsum(change[:-1], dtype=np.int8).astype(bool)]
            offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
            words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(packed))
            found = pc.value_counts(words)
            yield pa.RecordBatch.from_arrays([found.field("values").cast(pa.string()), found.field("counts")], ["word", "n"])

    rows = docs.select(F.col(text_column).alias("text")).where("text is not null")
    counts = rows.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least_count)


def _halves(states: DataFrame) -> DataFrame:
    """Each word's next initial states: one with the first half of its open part settled, one with the second.

    The halves are those of the shorter word's open part, so that both words of a pair agree on them.
    """
    half = F.floor(F.col("open") / 2).cast("int")
    last = F.length("after") + F.col("open") - half
    front = F.substring(F.col("word"), F.lit(1), F.length("before") + half)
    back = F.substring(F.col("word"), F.length("word") - last + 1, last)
    first_settled = F.struct(front.alias("before"), F.col("after"), (F.col("open") - half).alias("open"))
    second_settled = F.struct(F.col("before"), back.alias("after"), half.alias("open"))
    return states.select("word", "n", "total", F.explode(F.array(first_settled, second_settled)).alias("state")).select("word", "n", "total", "state.*")


class _Acceptors:
    """Minimised acceptors of word sets over shared states, and their compositions with one edit.

    A state is a number; equal sets of endings have one state. The composition of two
    states without an edit holds their common endings.
    """

    def __init__(self) -> None:
        self.number: dict[tuple, int] = {}
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self.common: dict[tuple[int, int], list[str]] = {}
        self.edited: dict[int, list[tuple[str, str]]] = {}

    def state(self, words: list[str], depth: int = 0) -> int:
        """The state that accepts what follows the first `depth` letters of the sorted distinct words."""
        final = len(words[0]) == depth
        arcs = {letter: self.state(list(some), depth + 1) for letter, some in groupby(words[final:], key=lambda word: word[depth])}
        key = (final, *arcs.items())
        if key not in self.number:
            self.number[key] = len(self.arcs)
            self.arcs.append(arcs)
            self.final.append(final)
        return self.number[key]

    def shared(self, one: int, other: int) -> list[str]:
        """Endings that both states accept."""
        key = (one, other) if one < other else (other, one)
        if key not in self.common:
            a, b = self.arcs[one], self.arcs[other]
            found = [letter + rest for letter in a.keys() & b.keys() for rest in self.shared(a[letter], b[letter])]
            self.common[key] = ["", *found] if self.final[one] and self.final[other] else found
        return self.common[key]

    def pairs(self, state: int) -> list[tuple[str, str]]:
        """Pairs of accepted endings that one inserted or replaced letter parts, the shorter first; some may come twice."""
        if state not in self.edited:
            arcs = self.arcs[state]
            found = [(letter + a, letter + b) for letter, next_ in arcs.items() for a, b in self.pairs(next_)]
            found += [(rest, letter + rest) for letter, next_ in arcs.items() for rest in self.shared(state, next_)]
            found += [(x + rest, y + rest) for x, a in arcs.items() for y, b in arcs.items() if x < y for rest in self.shared(a, b)]
            self.edited[state] = found
        return self.edited[state]


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, _ in whole_groups(batches, ["state"], 1 << 14):
        acceptors, found = _Acceptors(), []
        rows = zip(*(batch.column(x).to_pylist() for x in ("total", "before", "after", "word", "n")), strict=True)
        for (total, before, after), group in groupby(rows, key=lambda row: row[:3]):
            counts = {word[len(before) : len(word) - len(after)]: (word, n) for *_, word, n in group}
            if len(counts) < 2:
                continue
            for a, b in set(acceptors.pairs(acceptors.state(sorted(counts)))):
                (one, one_n), (other, other_n) = counts[a], counts[b]
                # A letter added at the end of the open part belongs to the state that has settled its first half.
                if len(one) == total and not (after and len(b) > len(a) and b.startswith(a)):
                    found += [(one, other, other_n), (other, one, one_n)]
        columns = zip(*found, strict=True) if found else ([], [], [])
        kinds = (pa.string(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], ["word", "near", "near_n"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, near, near_n) for each ordered pair of words that one inserted, deleted or replaced character parts.

    `vocabulary` has distinct words and their counts `n`.
    """
    # A pair's shorter word has `total` letters; the longer one may have one more.
    lengths = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("total")
    states = vocabulary.where("word != ''").select("word", "n", lengths).select("*", F.lit("").alias("before"), F.lit("").alias("after"), F.col("total").alias("open"))
    together = Window.partitionBy("state", "total", "before", "after")
    near = None
    while near is None or states.take(1):
        states = _halves(states).withColumn("state", F.xxhash64("total", "before", "after"))
        states = stored(states.withColumn("size", F.count("*").over(together)).where("size > 1"), "spelling")
        wide = (F.col("open") > 1) & ((F.col("size") > STATE_WORDS) | (F.col("open") > OPEN_LETTERS))
        ready = states.where(~wide).repartition("state").sortWithinPartitions("state", "total", "before", "after")
        found = ready.select("state", "total", "before", "after", "word", "n").mapInArrow(_near, "word string, near string, near_n long")
        near = found if near is None else near.union(found)
        states = states.where(wide)
    return near


def spelling_variants(vocabulary: DataFrame, times: int = TIMES) -> DataFrame:
    """One row per word: its `form` and `root`, counts `n` and `form_n`, and the number of near words `n_near`.

    A word's form is its most frequent near word, the first in code-point order among
    equals, if that is at least `times` (2 or more) as frequent; else null. Its root is where the forms
    lead, or the word itself. `vocabulary` has distinct words and their counts `n`.
    """
    vocabulary = stored(vocabulary.select("word", "n"), "spelling")
    best = F.min(F.struct((-F.col("near_n")).alias("rarer"), F.col("near").alias("near"))).alias("best")
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best)
    frequent: Column = -F.col("best.rarer") >= times * F.col("n")
    found = vocabulary.join(near, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, -F.col("best.rarer")).alias("form_n"))
    found = stored(found, "spelling")
    # Counts grow `times` with each step, which bounds the steps; every join doubles those taken.
    most = found.agg(F.max("n")).first()[0] or 1
    steps = stored(found.where("form is not null").select("word", F.col("form").alias("root")), "spelling")
    for _ in range(math.ceil(math.log2(max(1, math.log(most, times))))):
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = steps.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    rooted = found.join(steps, "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def run_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """The common form of every word of the documents."""
    return spelling_variants(count_words(spark.read.parquet(f"{root}/documents.parquet")))
