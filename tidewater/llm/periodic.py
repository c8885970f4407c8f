"""Periodic runs: stretches of a text in which a group of words follows itself.

A suffix automaton of the words has a node for every set of places at which some
sequences end. With each word, the path from the node of the text so far to the root is
recoloured with the word's number by link-cut access. A part of the path that had an
older colour holds sequences that ended there before; where that is no further back than
they are long, they are squares. The longest of a part begins where the run begins, and
the last word that yields it ends the run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import words as w
from tidewater.llm.quality import repeated

# Words that a run has at least; it also holds its period twice or more.
LEAST_WORDS = 12


def _automaton(codes: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton's suffix links and longest lengths by node, and the node of each prefix; node 1 is the root."""
    after: list[dict[int, int]] = [{}, {}]
    link, length, prefix = [0, 0], [0, 0], []
    last = 1
    for count, code in enumerate(codes, 1):
        new = len(link)
        after.append({})
        length.append(count)
        node = last
        while node and code not in after[node]:
            after[node][code] = new
            node = link[node]
        if not node:
            link.append(1)
        else:
            old = after[node][code]
            if length[old] == length[node] + 1:
                link.append(old)
            else:
                copy = new + 1
                link += [copy, link[old]]
                after.append(after[old].copy())
                length.append(length[node] + 1)
                link[old] = copy
                while node and after[node].get(code) == old:
                    after[node][code] = copy
                    node = link[node]
        prefix.append(new)
        last = new
    return link, length, prefix


class _Paths:
    """A rooted forest cut into coloured vertical paths, each kept as a splay tree ordered by depth."""

    def __init__(self, parents: list[int]):
        self.up = parents  # the splay tree's parent, or at its root the node above the path
        self.above = [0] * len(parents)
        self.below = [0] * len(parents)
        self.colour = [0] * len(parents)  # right at the roots of splay trees only

    def _raise(self, x: int) -> None:
        """Makes x the root of its splay tree."""
        up, above, below = self.up, self.above, self.below
        while True:
            y = up[x]
            if not y or (above[y] != x and below[y] != x):
                return
            z = up[y]
            inner = z and (above[z] == y or below[z] == y)
            if not inner:
                self.colour[x] = self.colour[y]
                turns = (x,)
            else:
                turns = (y, x) if (above[y] == x) == (above[z] == y) else (x, x)
                if not up[z] or (above[up[z]] != z and below[up[z]] != z):
                    self.colour[x] = self.colour[z]
            for a in turns:
                b = up[a]
                c = up[b]
                if c:
                    if above[c] == b:
                        above[c] = a
                    elif below[c] == b:
                        below[c] = a
                if above[b] == a:
                    moved = above[b] = below[a]
                    below[a] = b
                else:
                    moved = below[b] = above[a]
                    above[a] = b
                if moved:
                    up[moved] = b
                up[b], up[a] = a, c

    def recolour(self, node: int, colour: int) -> Iterator[tuple[int, int]]:
        """Joins the path from `node` to its root and colours it; gives the deepest node and old colour of each part that had one."""
        lower = 0
        while node:
            self._raise(node)
            old = self.colour[node]
            if old:
                yield node, old
            if self.below[node]:
                self.colour[self.below[node]] = old
            self.below[node] = lower
            lower, node = node, self.up[node]
        self.colour[lower] = colour


def runs_of(codes: list[int], least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and period."""
    link, length, prefix = _automaton(codes)
    # A whole run repeats this many words or more at the distance of its period.
    short = (least + 1) // 2
    paths = _Paths([0 if length[up] < short else up for up in link])
    ends: dict[tuple[int, int], int] = {}
    for end, node in enumerate(prefix, 1):
        if end >= short:
            for part, before in paths.recolour(node, end):
                if end - before <= length[part]:
                    ends[before - length[part], end - before] = end
    return sorted((start, end - start, period) for (start, period), end in ends.items() if end - start >= least)


def _text_runs(words: w.Words, least: int) -> np.ndarray:
    """Rows of text, start, length and period, by text, start and period; starts count from the text's first word.

    Every word of a run lies in a window of half the least length that the text
    holds twice, so only stretches of such windows go through an automaton.
    """
    size = (least + 1) // 2
    text_of, codes = words.text_of, w.hashes(words)
    at = w.window_starts(words, size)
    again, _ = repeated((w.windows(codes, size)[at]) + w.mix(text_of[at].astype(np.uint64)))
    inside = np.concatenate([[False], w.covered(len(codes), at[again], size), [False]])
    edge = np.zeros(len(codes) + 1, bool)
    edge[words.first] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    rows = []
    for a, b in zip(starts.tolist(), ends.tolist(), strict=True):
        if b - a >= least:
            _, dense = np.unique(codes[a:b], return_inverse=True)
            text = int(text_of[a])
            rows += [(text, a - int(words.first[text]) + start, length, period) for start, length, period in runs_of(dense.tolist(), least)]
    return np.array(rows, np.int64).reshape(-1, 4)


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """One row per input row: its id, `runs` and `collapsed`.

    Words lie between white space. A run is a stretch of at least `least` words, and of
    twice its smallest period, that no neighbouring word continues; `runs` lists start,
    length and period by start, then period. `collapsed` is the text with each run cut to
    its first period, its words joined by one space. Null and blank texts have no runs
    and collapse to an empty text; repeated rows each get a row. Memory grows with the
    longest repeated stretch of one text.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.sliced(batches, "text"):
            words = w.words_of(batch.column("text"))
            text, start, length, period = _text_runs(words, least).T
            change = np.zeros(len(words.starts) + 1, np.int64)
            first = words.first[text] + start
            np.add.at(change, first + period, 1)
            np.add.at(change, first + length, -1)
            packed, begins, ends = w.joined(words, np.cumsum(change[:-1]) == 0)
            view = memoryview(packed)
            bounds = np.searchsorted(text, np.arange(len(batch) + 1)).astype(np.int32)
            runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
            texts = pa.array([view[a:b] for a, b in zip(begins, ends, strict=True)], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(pa.array(bounds), runs), texts], ["id", "runs", "collapsed"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kinds = f"id {dict(rows.dtypes)['id']}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return rows.mapInArrow(find, kinds).withColumnRenamed("id", id_column)


def run_digests(runs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest run, and digests of all runs and of the collapsed text.

    `runs` comes from `periodic_runs`. Ties for the longest go to the smallest start,
    then period; without a run its columns are null.
    """
    lines = F.transform("runs", lambda run: F.concat_ws(",", run.start, run.length, run.period))
    order = F.transform("runs", lambda run: F.struct((-run.length).alias("shorter"), run.start.alias("start"), run.period.alias("period")))
    longest = runs.withColumn("longest", F.array_min(order)).withColumn("length", -F.col("longest.shorter"))
    return longest.select(
        *[name for name in runs.columns if name not in ("runs", "collapsed")],
        F.size("runs").cast("long").alias("n_runs"), "longest.start", "length", "longest.period",
        F.floor(1000 * F.col("length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
