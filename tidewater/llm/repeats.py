"""Removal of passages that already stand earlier in the corpus.

A passage counts as repeated from a number of consecutive words on. Every
window of that length has an anchor, the smallest-hashing run of words in it,
so equal windows share an anchor. Neighbouring windows with the same anchor form
a segment. Segments whose anchor stands alone in the corpus need no further
look, and equal segments are told by their hashes. What is left, different
segments around one anchor, goes by anchor to reference shards: each keeps a
suffix automaton of the segments read so far, and the matching statistics of the
next segment tell which of its windows stand earlier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import words as w
from tidewater.llm.tables import stored, whole_groups

WINDOW = 20
ANCHOR = 8
# Anchors found more often are settled window by window, so that no shard outgrows its task.
SHARD_SEGMENTS = 1000
# Anchors of a larger share of the segments are looked up in every task: at most one in this share.
HOT_SHARE = 0.001


class SuffixAutomaton:
    """All substrings of the sequences added so far."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def matches(self, symbols: list[int], least: int) -> list[bool]:
        """For each position, whether the `least` symbols that end there occur."""
        state = size = 0
        found = []
        for symbol in symbols:
            while state and symbol not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if symbol in self.next[state]:
                state, size = self.next[state][symbol], size + 1
            found.append(size >= least)
        return found

    def add(self, symbols: list[int]) -> None:
        last = 0
        for symbol in symbols:
            last = self._extend(last, symbol)

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, symbol: int) -> int:
        """The state of exactly the sequence of `state` and the symbol, parted from longer ones if need be."""
        target = self.next[state][symbol]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(symbol) == target:
            self.next[state][symbol] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self.next[last]:
            return self._split(last, symbol)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and symbol not in self.next[last]:
            self.next[last][symbol] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, symbol)
        return new


def _anchors(codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For the windows that start at `at`: where the smallest-hashing run of words in each lies, the first of equals."""
    bits = np.uint64((1 << 24) - 1)
    runs = w.windows(codes, ANCHOR)
    least = (runs & ~bits) | (np.arange(len(runs), dtype=np.uint64) & bits)
    width, wanted = 1, WINDOW - ANCHOR + 1
    while 2 * width <= wanted:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < wanted:
        least = np.minimum(least[: len(least) - wanted + width], least[wanted - width :])
    return at + ((least[at] - at.astype(np.uint64)) & bits).astype(np.int64)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in w.sliced(batches, "text"):
        words = w.words_of(batch.column("text"))
        codes, at = w.hashes(words), w.window_starts(words, WINDOW)
        place = _anchors(codes, at) if len(at) else at
        begins = np.flatnonzero(np.diff(place, prepend=-1))
        counts = np.diff(begins, append=len(at))
        starts = at[begins]
        text_of = np.searchsorted(words.first, starts, "right") - 1
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(w.windows(codes, ANCHOR)[place[begins]].view(np.int64)),
                pa.array(w.range_hashes(codes, starts, starts + counts + WINDOW - 1).view(np.int64)),
                batch.column("id").take(pa.array(text_of)), pa.array((starts - words.first[text_of]).astype(np.int32)), pa.array(counts.astype(np.int32)),
            ],
            ["anchor", "segment", "id", "start", "n"],
        )


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word hashes of the wanted segments, or of each window of those with a common anchor."""
    for batch in w.sliced(batches, "text"):
        words = w.words_of(batch.column("text"))
        codes = w.hashes(words)
        wanted = batch.column("wanted")
        spans = wanted.flatten()
        anchor, start, n, common = (spans.field(k).to_numpy(zero_copy_only=False) for k in range(4))
        text_of = np.repeat(np.arange(len(batch)), np.diff(wanted.offsets.to_numpy()))
        begins = words.first[text_of] + start
        single = np.repeat(np.flatnonzero(common), n[common])
        shift = np.arange(len(single)) - np.repeat(np.cumsum(n[common]) - n[common], n[common])
        keys = w.range_hashes(codes, begins[single] + shift, begins[single] + shift + WINDOW).view(np.int64)
        some = np.flatnonzero(~common)
        contents = [codes[a : a + k + WINDOW - 1].tobytes() for a, k in zip(begins[some], n[some], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([anchor[some], keys])), batch.column("id").take(pa.array(text_of[np.concatenate([some, single])])),
                pa.array(np.concatenate([start[some], start[single] + shift]).astype(np.int32)), pa.array(contents + [None] * len(single), pa.binary()),
            ],
            ["anchor", "id", "start", "words"],
        )


def _first_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of the segments of each shard that no earlier segment holds."""
    for batch, bounds in whole_groups(batches, ["anchor"], rows=1024):
        contents, rows, starts = batch.column("words"), [], []
        first = batch.column("start").to_numpy()
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            shard = SuffixAutomaton()
            for k in range(a, b):
                symbols = np.frombuffer(contents[k].as_buffer(), np.uint64).tolist()
                for at, known in enumerate(shard.matches(symbols, WINDOW)[WINDOW - 1 :]):
                    if not known:
                        rows.append(k)
                        starts.append(first[k] + at)
                shard.add(symbols)
        yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows, pa.int64())), pa.array(starts, pa.int32())], ["id", "start"])


def recurring_segments(segments: DataFrame, job: str) -> DataFrame:
    """Segments whose anchor recurs: whether different ones are `contested` around it, and whether it is `common`.

    The few anchors that hold a large share of all segments are broadcast, and their
    segments take a key of their own in the shuffle, so no task gets all of them.
    """
    sizes = segments.groupBy("anchor").agg(F.count("*").alias("size"), (F.min("segment") != F.max("segment")).alias("contested"))
    sizes = stored(sizes.where("size > 1"), job)
    total = sizes.agg(F.sum("size")).first()[0] or 0
    about = F.struct("contested", (F.col("size") > SHARD_SEGMENTS).alias("common"))
    hot = sizes.where(F.col("size") > HOT_SHARE * total).select("anchor", about.alias("hot"))
    spread = F.when(F.col("hot").isNull(), F.col("anchor")).otherwise(F.xxhash64("id", "start"))
    keyed = segments.join(F.broadcast(hot), "anchor", "left").withColumn("key", spread)
    found = keyed.join(sizes.select(F.col("anchor").alias("key"), about.alias("other")), "key", "left")
    return found.withColumn("about", F.coalesce("hot", "other")).where("about is not null").select("anchor", "segment", "id", "start", "n", "about.*")


def repeated_windows(texts: DataFrame) -> DataFrame:
    """Per id: `live` segments (start, n) whose anchor recurs, and the windows among them that stand `first`.

    `texts` has columns id and text. Windows of live segments that aren't first stand earlier.
    """
    job = "repeats"
    segments = texts.mapInArrow(_segments, "anchor long, segment long, id long, start int, n int")
    live = stored(recurring_segments(segments, job), job)
    firsts = live.groupBy("anchor", "segment", "n", "contested", "common").agg(F.min(F.struct("id", "start")).alias("least"))
    firsts = firsts.select("anchor", "n", "contested", "common", "least.*")

    wanted = firsts.where("contested").groupBy("id").agg(F.collect_list(F.struct("anchor", "start", "n", "common")).alias("wanted"))
    contents = stored(texts.dropDuplicates(["id"]).join(wanted, "id").select("id", "text", "wanted").mapInArrow(_contents, "anchor long, id long, start int, words binary"), job)
    shards = contents.where("words is not null").repartition("anchor").sortWithinPartitions("anchor", "id", "start")
    single = contents.where("words is null").groupBy("anchor").agg(F.min(F.struct("id", "start")).alias("least")).select("least.*")
    found = shards.mapInArrow(_first_windows, "id long, start int").union(single).withColumn("n", F.lit(1))
    found = found.union(firsts.where("not contested").select("id", "start", "n"))
    spans = live.select("id", "start", "n", F.lit(False).alias("first")).union(found.withColumn("first", F.lit(True)))
    return spans.groupBy("id").agg(F.collect_list(F.struct("start", "n", "first")).alias("spans"))


def _removed(words: w.Words, spans: pa.Array) -> np.ndarray:
    """Marks the words inside a window that stands earlier."""
    values = spans.flatten()
    start, n, first = (values.field(k).to_numpy(zero_copy_only=False) for k in range(3))
    text_of = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy())
    at = words.first[text_of] + start

    def within(some: np.ndarray) -> np.ndarray:
        change = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(change, at[some], 1)
        np.add.at(change, (at + n)[some], -1)
        return np.cumsum(change[:-1]) > 0

    earlier = within(~first) & ~within(first)
    return w.covered(len(words.starts), np.flatnonzero(earlier), WINDOW)


def _with_spans(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    spans = repeated_windows(texts).withColumnRenamed("id", "span_id")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).cast("long").alias("id"))
    return rows.join(spans, F.col("id") == F.col("span_id"), "left").select("row", "spans")


def _texts(batches: Iterator[pa.RecordBatch], text_column: str) -> Iterator[tuple[pa.Array, w.Words, np.ndarray]]:
    split = (pa.RecordBatch.from_arrays([b.column("row"), b.column("spans"), b.column("row").field(text_column)], ["row", "spans", "text"]) for b in batches)
    for batch in w.sliced(split, "text"):
        words = w.words_of(batch.column("text"))
        yield batch.column("row"), words, _removed(words, batch.column("spans"))


def repeat_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: its words, how many are removed as repeats, and a digest of those kept.

    Words are split at white space and compared unchanged. A word is removed if
    it lies in a run of 20 consecutive words that also starts earlier: in a
    document with a smaller id, or earlier in the same one. Null and blank texts
    have no words. Rows with equal ids and texts count as one document.
    """
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, words, removed in _texts(batches, text_column):
            yield pa.RecordBatch.from_arrays(
                [row.field(id_column), pa.array(words.counts), pa.array(w.sums(removed, words.first)), pa.array(w.joined_digests(words, ~removed), pa.string())],
                ["id", "n_words", "n_removed", "kept_sha256"],
            )

    rows = _with_spans(docs.select(id_column, text_column), id_column, text_column)
    kind = dict(docs.dtypes)[id_column]
    return rows.mapInArrow(report, f"id {kind}, n_words long, n_removed long, kept_sha256 string").withColumnRenamed("id", id_column)


def cut_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`docs` without the repeated words; what is kept stays as it was, other columns too.

    A document of which nothing is left goes; one without words stays.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, words, removed in _texts(batches, text_column):
            texts = row.field(text_column).to_pylist()
            gone = w.sums(removed, words.first)
            for k in np.flatnonzero(gone):
                here = slice(words.first[k], words.first[k + 1])
                starts, ends, out = words.starts[here], words.ends[here], removed[here]
                edges = np.flatnonzero(np.diff(np.concatenate([[1], out.astype(np.int8), [1]])))
                parts = [words.data[starts[a] : starts[b] if b < len(out) else ends[b - 1]].tobytes() for a, b in zip(edges[::2], edges[1::2], strict=True)]
                texts[k] = b"".join(parts).decode().rstrip() if parts else None
            columns = [pa.array(texts, pa.string()) if f.name == text_column else row.field(f.name) for f in row.type]
            found = pa.StructArray.from_arrays(columns, fields=list(row.type))
            yield pa.RecordBatch.from_arrays([found.filter(pa.array((gone == 0) | (gone < words.counts)))], ["row"])

    rows = _with_spans(docs, id_column, text_column)
    return rows.mapInArrow(cut, rows.select("row").schema).select("row.*")


def run_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages that stand earlier are removed."""
    return repeat_report(spark.read.parquet(f"{root}/documents.parquet"))
