"""Benchmark decontamination with an FM-index per training shard.

A task gathers documents into shards, indexes the words of each shard that a
benchmark could match, and searches all benchmark phrases backwards through
ranks in a wavelet matrix. Matches are located by walking to sampled suffix
positions; overlapping matches merge into spans of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import words as w
from tidewater.llm.tables import stored

WINDOW = 13
# Words of hits per 100 words of a document from which it counts as contaminated.
CONTAMINATED_PERCENT = 5
# Benchmark text broadcast at once; a larger benchmark is searched in several passes.
BLOCK_BYTES = 8 << 20
SHARD_BYTES = 24 << 20
SAMPLE_EVERY = 16


class FMIndex:
    """Backward search over runs of symbols, each in 1 .. size; 0 ends every run."""

    def __init__(self, symbols: np.ndarray, size: int):
        n = len(symbols)
        ends = symbols == 0
        # Each end differs from all others, so that suffixes compare within their run.
        ranks = np.where(ends, np.cumsum(ends), symbols + ends.sum())
        length = 1
        while True:
            following = np.zeros(n, np.int64)
            following[:-length] = ranks[length:]
            keys = ranks * (following.max(initial=0) + 1) + following
            order = np.argsort(keys, kind="stable")
            new = np.concatenate([[True], keys[order[1:]] != keys[order[:-1]]])
            ranks[order] = np.cumsum(new)
            if new.all():
                break
            length *= 2
        self.before = symbols[order - 1]
        self.sampled = (order % SAMPLE_EVERY == 0) | (self.before == 0)
        self.order = order
        self.smaller = np.searchsorted(np.sort(symbols), np.arange(size + 2))
        # Wavelet matrix: one rank table per bit, highest first, zeros moved to the front.
        self.zeros: list[tuple[int, np.ndarray]] = []
        left = self.before
        for bit in reversed(range(int(size).bit_length())):
            ones = (left >> bit) & 1 == 1
            table = np.zeros(n + 1, np.int32)
            np.cumsum(~ones, out=table[1:])
            self.zeros.append((bit, table))
            left = np.concatenate([left[~ones], left[ones]])
        self.origin = np.zeros(size + 1, np.int64)
        self.origin = self._descend(np.arange(size + 1), np.zeros(size + 1, np.int64))

    def _descend(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        for bit, table in self.zeros:
            zeros = table[rows]
            rows = np.where((symbols >> bit) & 1 == 1, table[-1] + rows - zeros, zeros)
        return rows

    def step(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """First row of the suffixes that put each symbol before the suffixes from each row on."""
        return self.smaller[symbols] + self._descend(symbols, rows) - self.origin[symbols]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of all matches of equally long phrases, and the phrase of each."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.order))
        alive = np.arange(len(phrases))
        for symbols in phrases.T[::-1]:
            low, high = self.step(symbols[alive], low), self.step(symbols[alive], high)
            some = low < high
            alive, low, high = alive[some], low[some], high[some]
        counts = high - low
        rows = np.repeat(low - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
        return self._locate(rows), np.repeat(alive, counts)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        found, open_, walked = np.zeros(len(rows), np.int64), np.arange(len(rows)), 0
        while len(open_):
            here = self.sampled[rows]
            found[open_[here]] = self.order[rows[here]] + walked
            open_, rows, walked = open_[~here], rows[~here], walked + 1
            rows = self.step(self.before[rows], rows)
        return found


class Phrases(NamedTuple):
    """Benchmark windows as symbols of a vocabulary, by length, with the items that hold each."""

    vocabulary: np.ndarray
    by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    items: list[str]


def _phrases(rows: list[tuple[str | None, str | None]]) -> Phrases:
    words = w.words_of(pa.array([text for _, text in rows], pa.string()), w.PUNCTUATION, lower=True)
    hashes = w.hashes(words)
    vocabulary = np.unique(hashes)
    symbols = np.searchsorted(vocabulary, hashes) + 1
    items = sorted({item or "" for item, _ in rows})
    number = {item: k for k, item in enumerate(items)}
    item_of = np.array([number[item or ""] for item, _ in rows], np.int64)
    sizes = np.minimum(words.counts, WINDOW)
    by_length = {}
    for size in set(sizes[sizes > 0].tolist()):
        at = w.window_starts(words, size)
        at = at[sizes[words.text_of[at]] == size]
        found, which = np.unique(symbols[at[:, None] + np.arange(size)], axis=0, return_inverse=True)
        pairs = np.unique(np.stack([which.ravel(), item_of[words.text_of[at]]]), axis=1)
        by_length[size] = found, np.searchsorted(pairs[0], np.arange(len(found) + 1)), pairs[1]
    return Phrases(vocabulary, by_length, items)


def _blocks(benchmark: DataFrame) -> Iterator[Phrases]:
    block, size = [], 0
    for row in benchmark.toLocalIterator():
        block.append(tuple(row))
        size += len(row[1] or "")
        if size >= BLOCK_BYTES:
            yield _phrases(block)
            block, size = [], 0
    if block:
        yield _phrases(block)


def _search(shard: list[tuple[w.Words, np.ndarray]], phrases: Phrases) -> list[tuple[np.ndarray, list[set[str]]]]:
    """For each slice of a shard: marks of its hit words, and the items found in each text."""
    least = min(phrases.by_length, default=1)
    symbols, places, bounds = [], [], [0]
    for words, hashes in shard:
        at = np.minimum(np.searchsorted(phrases.vocabulary, hashes), max(len(phrases.vocabulary) - 1, 0))
        known = phrases.vocabulary[at] == hashes if len(phrases.vocabulary) else np.zeros(len(hashes), bool)
        inner = np.concatenate([[0], known.astype(np.int8), [0]])
        cut = words.first[1:-1][words.first[1:-1] < len(known)]
        begins = np.union1d(np.flatnonzero(np.diff(inner) == 1), cut[known[cut]]) if len(known) else np.zeros(0, np.int64)
        stops = np.flatnonzero(np.diff(inner) == -1)
        ends = np.minimum(stops[np.searchsorted(stops, begins, "right")], np.append(begins[1:], len(known))) if len(begins) else begins
        long = ends - begins >= least
        begins, sizes = begins[long], (ends - begins)[long] + 1
        total = int(sizes.sum())
        place = np.repeat(begins - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(total) if total else np.zeros(0, np.int64)
        run = np.append(at + 1, 0)[place]
        if total:
            run[np.cumsum(sizes) - 1] = 0
        symbols.append(run)
        places.append(place)
        bounds.append(bounds[-1] + total)
    joined, place = np.concatenate(symbols), np.concatenate(places)
    changes = [np.zeros(len(words.starts) + 1, np.int64) for words, _ in shard]
    items: list[list[set[str]]] = [[set() for _ in words.counts] for words, _ in shard]
    if len(joined):
        index = FMIndex(joined, len(phrases.vocabulary))
        for size, (found, first, of) in phrases.by_length.items():
            positions, which = index.find(found)
            slices = np.searchsorted(bounds, positions, "right") - 1
            for k in np.unique(slices):
                words, here = shard[k][0], slices == k
                at = place[positions[here]]
                np.add.at(changes[k], at, 1)
                np.add.at(changes[k], at + size, -1)
                texts = np.searchsorted(words.first, at, "right") - 1
                for text, phrase in np.unique(np.stack([texts, which[here]]), axis=1).T:
                    items[k][text].update(phrases.items[i] for i in of[first[phrase] : first[phrase + 1]])
    hits = [np.cumsum(change[:-1]) > 0 for change in changes]
    return list(zip(hits, items, strict=True))


HITS = "struct<n_words: long, n_hit: long, contaminated: boolean, items: array<string>, spans: array<struct<start: long, end: long>>>"
_HITS = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("contaminated", pa.bool_()), ("items", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
])


def _hits(words: w.Words, hit: np.ndarray, items: list[set[str]], earlier: pa.Array) -> pa.Array:
    """One struct per text; `earlier` holds what other parts of the benchmark have hit."""
    first, counts = words.first, words.counts
    if earlier.null_count < len(earlier):
        for k, old in enumerate(earlier.to_pylist()):
            if old:
                items[k].update(old["items"])
                for span in old["spans"]:
                    hit[first[k] + span["start"] : first[k] + span["end"]] = True
    n_hit = w.sums(hit, first)
    out = []
    for k, n in enumerate(n_hit):
        edges = np.flatnonzero(np.diff(np.concatenate([[0], hit[first[k] : first[k + 1]].astype(np.int8), [0]]))) if n else []
        out.append({
            "n_words": int(counts[k]), "n_hit": int(n), "contaminated": bool(n and 100 * n >= CONTAMINATED_PERCENT * counts[k]),
            "items": sorted(items[k]), "spans": [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2], strict=True)],
        })
    return pa.array(out, _HITS)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, item_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Each input row as struct `row`, with struct `hits` of what it shares with the benchmark.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
    A phrase is 13 consecutive words of an item, or the whole item if it is
    shorter; every word inside an occurrence counts as hit. `spans` are merged
    ranges of hit words, `items` the ids of the items found, as sorted strings
    (null ids read as empty). Null and empty texts hit nothing; rows that repeat
    are each reported. The benchmark is broadcast in blocks of bounded size, one at a time.
    """
    context = docs.sparkSession.sparkContext
    items = benchmark.select(F.col(item_column).cast("string"), F.col(text_column))
    rows = docs.select(F.struct("*").alias("row"), F.lit(None).cast(HITS).alias("hits"))
    blocks = _blocks(items)
    shared = context.broadcast(next(blocks, None) or _phrases([]))
    for phrases in blocks:
        # The hits of one block are stored before the next one is sent out.
        rows = stored(rows.mapInArrow(_searcher(shared, text_column), rows.schema), "decontamination")
        shared.destroy()
        shared = context.broadcast(phrases)
    return rows.mapInArrow(_searcher(shared, text_column), rows.schema)


def _searcher(shared, text_column: str):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results() -> Iterator[pa.RecordBatch]:
            found = _search([part[1:] for part in shard], shared.value)
            for (batch, words, _), (hit, items) in zip(shard, found, strict=True):
                rows = batch.column("row")
                yield pa.RecordBatch.from_arrays([rows, _hits(words, hit, items, batch.column("hits"))], ["row", "hits"])

        shard, size = [], 0
        texts = (
            pa.RecordBatch.from_arrays([b.column("row"), b.column("hits"), b.column("row").field(text_column)], ["row", "hits", "text"])
            for b in batches
        )
        for batch in w.sliced(texts, "text"):
            words = w.words_of(batch.column("text"), w.PUNCTUATION, lower=True)
            shard.append((batch, words._replace(data=words.data[:0]), w.hashes(words)))
            size += len(words.data)
            if size >= SHARD_BYTES:
                yield from results()
                shard, size = [], 0
        if shard:
            yield from results()

    return search


def contamination_report(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per document: its words, those hit, the number and a digest of the items found, and the verdict."""
    hits = find_benchmark_text(docs.select(id_column, "text"), benchmark)
    return hits.select(
        f"row.{id_column}", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"), "hits.contaminated", "hits.spans",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` that are not contaminated, with their columns unchanged."""
    return find_benchmark_text(docs, benchmark).where(~F.col("hits.contaminated")).select("row.*")


def run_benchmark_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """What each document shares with the benchmark items."""
    return contamination_report(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
