"""Near-duplicate documents by fast similarity sketches, banding and exact verification.

A sketch has a fixed number of coordinates. In each round every shingle of a
document is thrown into one bin; the smallest (round, hash) in a bin becomes its
coordinate, and rounds go on until every bin is full, the second half of the
rounds filling one bin each. Two sketches agree in a coordinate with a
probability equal to the similarity of the sets. Bands of coordinates propose
candidates, and the full sets decide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import words as w
from tidewater.llm.components import smallest_reachable
from tidewater.llm.quality import repeated
from tidewater.llm.tables import stored, whole_groups

SHINGLE_WORDS = 5
# The probability that a pair at the limit of similarity misses all bands, at most.
MISSED = 2.5e-7
# Members of a bucket, and shingles in their sets, that one task compares with each other.
BLOCK = 1024
BLOCK_SHINGLES = 1 << 21


class Limit(NamedTuple):
    """A least similarity in percent, and the bands of sketch coordinates that find pairs from there on."""

    percent: int
    bands: int
    rows: int

    @property
    def coordinates(self) -> int:
        return self.bands * self.rows

    @property
    def least_agreement(self) -> int:
        """Coordinates that a similar pair shares: five standard deviations of the estimate below the limit."""
        share = self.percent / 100
        return int(self.coordinates * share - 5 * (self.coordinates * share * (1 - share)) ** 0.5)


def limit_of(percent: int) -> Limit:
    """The bands for a limit of 1 to 99 percent: as many rows, 8 at most, as leave a pair at the limit a chance of 0.26 or so in each."""
    share = percent / 100
    rows = min(8, max(1, round(math.log(0.2725) / math.log(share))))
    return Limit(percent, math.ceil(math.log(MISSED) / math.log(1 - share**rows)), rows)


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, in order of text, and each text's first."""
    words = w.words_of(texts, lower=True)
    codes, counts = w.hashes(words), words.counts
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    at = w.window_starts(words, SHINGLE_WORDS)
    hashes, text_of = w.windows(codes, SHINGLE_WORDS)[at], words.text_of[at]
    if len(short):
        whole = np.array([w.windows(codes[words.first[k] : words.first[k + 1]], counts[k])[0] + np.uint64(counts[k]) for k in short], np.uint64)
        order = np.argsort(np.concatenate([text_of, short]), kind="stable")
        hashes, text_of = np.concatenate([hashes, whole])[order], np.concatenate([text_of, short])[order]
    _, later = repeated(hashes + w.mix(text_of.astype(np.uint64)))
    hashes, text_of = hashes[~later], text_of[~later]
    return hashes, np.searchsorted(text_of, np.arange(len(counts) + 1))


def sketches(hashes: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """One row of `size` coordinates per set; sets lie between neighbouring bounds, empty ones stay unfilled."""
    unfilled = np.uint64(0xFFFFFFFFFFFFFFFF)
    out = np.full((len(first) - 1, size), unfilled, np.uint64)
    set_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    for turn in range(2 * size):
        if not len(hashes):
            break
        thrown = w.mix(hashes ^ w.mix(np.array([turn + 1], np.uint64)))
        bins = (thrown % np.uint64(size)).astype(np.int64) if turn < size else turn - size
        np.minimum.at(out.reshape(-1), set_of * size + bins, (np.uint64(turn) << np.uint64(53)) | (thrown >> np.uint64(11)))
        open_ = (out == unfilled).any(axis=1)[set_of]
        if not open_.all():
            hashes, set_of = hashes[open_], set_of[open_]
    return out


def _band_keys(sketch: np.ndarray, limit: Limit) -> np.ndarray:
    """The bucket of each sketch in each band: a scramble of the band's bytes and its number."""
    padded = np.zeros((len(sketch), limit.bands, 8), np.uint8)
    padded[:, :, : limit.rows] = sketch.reshape(len(sketch), limit.bands, limit.rows)
    return w.mix(padded.view(np.uint64)[:, :, 0] ^ w.mix(np.arange(1, limit.bands + 1, dtype=np.uint64)))


def _fingerprint(limit: Limit, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in w.sliced(batches, "text", rows=2048):
        hashes, first = _shingles(batch.column("text"))
        sizes = np.diff(first)
        keys = np.stack([w.sums(w.mix(hashes ^ np.uint64(salt)), first) for salt in (1, 2)], axis=1)
        sketch = w.mix(sketches(hashes, first, limit.coordinates)).astype(np.uint8)
        bands = _band_keys(sketch, limit)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"), pa.array(sizes), pa.array([x.tobytes() for x in keys], pa.binary()),
                pa.array([x.tobytes() for x in sketch], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * limit.bands, pa.int32()), pa.array(bands.reshape(-1).view(np.int64))),
            ],
            ["id", "n_shingles", "set_key", "sketch", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in w.sliced(batches, "text"):
        hashes, first = _shingles(batch.column("text"))
        sets = [np.sort(hashes[a:b]).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())], ["id", "shingles"])


def _similar(limit: Limit, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        good = []
        for one, other in zip(batch.column("one"), batch.column("other"), strict=True):
            one, other = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
            both = np.sort(np.concatenate([one, other]))
            common = int((both[1:] == both[:-1]).sum())
            good.append(100 * common >= limit.percent * (len(both) - common))
        yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))


def _verified(pairs: DataFrame, sets: DataFrame, limit: Limit) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("one"))
    other = sets.select(F.col("id").alias("b"), F.col("shingles").alias("other"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other").mapInArrow(partial(_similar, limit), "a long, b long")


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _joining_links(limit: Limit, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join the components of a bucket, fewer than it has members.

    Every pair of different components whose sketches agree well enough is decided by its
    full sets. A pair that shares several buckets is left to that of its first common band.
    """
    for batch, bounds in whole_groups(batches, ["band", "left", "right"]):
        ids, component, block, left, right = (batch.column(x).to_numpy() for x in ("id", "component", "block", "left", "right"))
        component = component.copy()
        band = batch.column("band").to_numpy().view(np.uint64)
        sketch = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(-1, limit.coordinates)
        keys = _band_keys(sketch, limit)
        links = []
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if (component[a:b] == component[a]).all():
                continue
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column("shingles").slice(a, b - a)]
            first = np.concatenate([[0], np.cumsum([len(x) for x in sets])])
            _, shingles = np.unique(np.concatenate(sets), return_inverse=True)
            sizes, own = np.diff(first), np.zeros(len(shingles), bool)
            for k in range(a, b - 1):
                rest = np.flatnonzero((component[k + 1 : b] != component[k]) & ((block[k + 1 : b] != block[k]) | (left[k] == right[k]))) + k + 1
                rest = rest[(sketch[rest] == sketch[k]).sum(axis=1) >= limit.least_agreement]
                rest = rest[keys[k][(keys[rest] == keys[k]).argmax(axis=1)] == band[k]]
                if not len(rest):
                    continue
                at, mine = rest - a, shingles[first[k - a] : first[k - a + 1]]
                own[mine] = True
                common = w.sums(own[shingles[_ranges(first[at], first[at + 1])]], np.concatenate([[0], np.cumsum(sizes[at])]))
                own[mine] = False
                for other in rest[100 * common >= limit.percent * (len(mine) + sizes[at] - common)]:
                    if component[other] != component[k]:
                        links.append((ids[k], ids[other]))
                        component[a:b][component[a:b] == component[other]] = component[k]
        pairs = np.array(links, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(pairs.max(axis=1)), pa.array(pairs.min(axis=1))], ["a", "b"])


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_percent: int = 85) -> DataFrame:
    """One row per input row: id, `n_shingles`, `component_id` and `kept`.

    Words are split at white space and A-Z lower-cased; a document's set holds
    its distinct runs of five words, or the whole sequence if it is shorter.
    Documents whose sets have a similarity of `min_percent` or more are linked, and
    `component_id` is the smallest id reachable over links; only that document
    is kept. Null and blank texts have no shingles and are linked with nothing.
    Rows with equal ids count as copies of one document only if their texts agree. A row
    without an id is a document of its own: kept, with a null `component_id`.

    Equal sets collapse to their smallest id first. Each bucket of a band is
    compared with its best connected member, which joins most groups of
    copies over few pairs; then only members that are still in different
    components are compared among themselves, in blocks, and only links that join
    two components leave a block.
    """
    job, limit = "near-duplicates", limit_of(min_percent)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    prints = stored(texts.mapInArrow(partial(_fingerprint, limit), "id long, n_shingles long, set_key binary, sketch binary, bands array<long>"), job)
    classes = prints.where("n_shingles > 0 and id is not null").groupBy("set_key").agg(F.min(F.struct("id", "n_shingles", "sketch", "bands")).alias("least"))
    buckets = classes.select("least.id", "least.n_shingles", F.explode("least.bands").alias("band"))
    crowded = buckets.groupBy("band").agg(F.count("*").alias("size"), F.sum("n_shingles").alias("shingles")).where("size > 1")
    members = stored(buckets.drop("n_shingles").join(crowded, "band"), job)

    weights = members.groupBy("id").agg(F.sum("size").alias("weight"))
    hubs = members.join(weights, "id").groupBy("band").agg(F.max_by("id", F.struct("weight", "id")).alias("hub"))
    pairs = members.join(hubs, "band").where("id != hub").select(F.greatest("id", "hub").alias("a"), F.least("id", "hub").alias("b")).distinct()
    sets = stored(texts.join(weights.select("id"), "id", "left_semi").mapInArrow(_sets, "id long, shingles binary").dropDuplicates(["id"]), job)
    links = stored(_verified(pairs, sets, limit), job)

    component = smallest_reachable(links)
    labelled = members.join(component, "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    blocks = F.ceil(F.greatest(F.col("size") / BLOCK, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    open_ = labelled.join(split, "band", "left_semi").withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int")).withColumn("blocks", blocks)
    open_ = open_.drop("size", "shingles").join(classes.select("least.id", "least.sketch"), "id").join(sets, "id")
    open_ = open_.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    compared = open_.select("band", F.least("block", "with").alias("left"), F.greatest("block", "with").alias("right"), "id", "component", "block", "sketch", "shingles")
    compared = compared.repartition("band", "left", "right").sortWithinPartitions("band", "left", "right")
    more = compared.mapInArrow(partial(_joining_links, limit), "a long, b long")
    component = smallest_reachable(links.union(more))

    least = classes.select("set_key", F.col("least.id").alias("class")).join(component.withColumnRenamed("id", "class"), "class", "left")
    found = prints.select("id", "n_shingles", "set_key").join(least, "set_key", "left")
    result = F.when(F.col("id").isNotNull(), F.coalesce("component", "class", "id"))
    kept = F.coalesce(F.col("id") == result, F.lit(True))
    return found.select(F.col("id").alias(id_column), "n_shingles", result.alias("component_id"), kept.alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", min_percent: int = 85) -> DataFrame:
    """The rows of `docs` that stand for their group of near-duplicates, with all columns."""
    found = near_duplicates(docs, id_column, min_percent=min_percent).groupBy(id_column).agg(F.max("kept").alias("kept"))
    return docs.join(found.where("not kept"), id_column, "left_anti")


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), min_percent=85)
