"""Packing of tokenised documents into sequences of fixed length.

The lengths of all pieces form a histogram of bounded size. Patterns of up to
three lengths that fill a sequence exactly are fitted to it by non-negative least
squares; their rounded repeat counts are packed as such, and what is left goes
longest first to the fullest sequence that still has room. Spark counts the
lengths and deals the pieces to the places of the plan.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm import words as w
from tidewater.llm.tables import stored

SEQUENCE = 1024
END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
# How a byte-level tokenizer parts a text before it merges bytes.
_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Later characters may belong to other classes in another Unicode version.
_NEWER = re.compile(r"[^\x00-\u024F]")


class _Encoder:
    """Ids of texts by the merges of a byte-level tokenizer file.

    Plain texts go through the faster of two libraries, with the same merges;
    texts with special tokens or characters outside Latin go through the other.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.special = [token["content"] for token in content["added_tokens"]]
        # The file spells each byte as a character: printable ones as themselves, the rest from U+0100 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in shown)}
        ranks = {bytes(map(byte_of.__getitem__, token)): number for token, number in content["model"]["vocab"].items()}
        self.merges = tiktoken.Encoding("merges", pat_str=_PARTS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        if _NEWER.search(text) or any(token in text for token in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return array("I", self.merges.encode_ordinary(text)).tobytes()


@cache
def _encoder(path: str) -> _Encoder:
    """One encoder per worker process, kept for its later tasks."""
    return _Encoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document: its number, start, length and the CRC-32 of its ids.

    A document is its ids followed by the end id. Longer ones are cut into whole
    sequences, of which the first may be shorter. `tokenizer` is a tokenizer file.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in w.sliced(batches, "text"):
            rows = []
            for k, text in enumerate(batch.column("text").to_pylist()):
                view = memoryview(encoder.encode(text or "") + end)
                count = len(view) // 4
                cuts = [0, *range(count % SEQUENCE or SEQUENCE, count + 1, SEQUENCE)]
                rows += [(k, i, a, b - a, zlib.crc32(view[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
            of, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(of)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc))], ["id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(pieces, f"id {dict(rows.dtypes)['id']}, piece int, start long, length long, ids_crc32 long")


class Plan(NamedTuple):
    """Places for the pieces of each length, in order: from[k] on, the pieces go to sequence[k], sequence[k] + 1 ... at offset[k].

    `key` is length << 40 plus the number of the first such piece.
    """

    key: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def _patterns(lengths: np.ndarray) -> np.ndarray:
    """Rows of three of the lengths, or of fewer and 0, that sum to a whole sequence."""
    some = np.concatenate([[0], lengths])
    a, b = (x.ravel() for x in np.meshgrid(some, some, indexing="ij"))
    c = SEQUENCE - a - b
    good = (a <= b) & (b <= c) & np.isin(c, lengths)
    return np.stack([a, b, c], axis=1)[good]


def _fitted_repeats(counts: np.ndarray, patterns: np.ndarray, steps: int = 1500) -> np.ndarray:
    """Non-negative repeat counts whose pattern lengths come closest to the histogram, by accelerated projected descent."""
    flat, scale = patterns.ravel(), max(counts.max(), 1)
    target = counts / scale
    used = np.bincount(flat, minlength=len(counts))
    used[0] = 0
    step = 1 / (3 * max(used.max(), 1))
    x = ahead = np.zeros(len(patterns))
    for k in range(steps):
        error = np.bincount(flat, np.repeat(ahead, 3), len(counts)) - target
        error[0] = 0
        new = np.maximum(ahead - step * error[patterns].sum(axis=1), 0)
        ahead, x = new + k / (k + 3) * (new - x), new
    return x * scale


def plan_packing(counts: np.ndarray) -> Plan:
    """Places for counts[n] pieces of each length n from 1 to the sequence length."""
    left = np.array(counts, np.int64)
    packed: list[tuple[tuple[int, ...], int]] = []

    def take(pattern: tuple[int, ...], times: int) -> None:
        lengths, each = np.unique(pattern, return_counts=True)
        times = int(min(times, (left[lengths] // each).min()))
        if times > 0:
            left[lengths] -= times * each
            packed.append((pattern, times))

    take((SEQUENCE,), int(left[SEQUENCE]))
    patterns = _patterns(np.flatnonzero(left))
    if len(patterns):
        repeats = _fitted_repeats(left, patterns)
        for k in np.argsort(-repeats)[: np.count_nonzero(repeats >= 0.5)]:
            take(tuple(x for x in patterns[k].tolist() if x), round(repeats[k]))
    room: dict[int, dict[tuple[int, ...], int]] = defaultdict(lambda: defaultdict(int))
    for length in reversed(np.flatnonzero(left).tolist()):
        count = int(left[length])
        while count:
            space = min((s for s in room if s >= length and room[s]), default=None)
            if space is None:
                each = min(SEQUENCE // length, count)
                fresh, pattern = count // each, (length,) * each
                count -= fresh * each
            else:
                pattern, open_ = room[space].popitem()
                each = min(space // length, count)
                fresh = min(open_, count // each)
                if open_ > fresh:
                    room[space][pattern] = open_ - fresh
                pattern, count = pattern + (length,) * each, count - fresh * each
            room[SEQUENCE - sum(pattern)][pattern] += fresh
    packed += [(pattern, times) for some in room.values() for pattern, times in some.items()]

    done, sequence, rows = np.zeros(SEQUENCE + 1, np.int64), 0, []
    for pattern, times in packed:
        offset = 0
        for length in pattern:
            rows.append(((length << 40) + done[length], sequence, offset))
            done[length] += times
            offset += length
        sequence += times
    return Plan(*np.array(sorted(rows), np.int64).reshape(-1, 3).T)


def pack_pieces(pieces: DataFrame) -> DataFrame:
    """`pieces` with `sequence_id` and `offset`; each sequence is filled from 0 without gaps.

    Pieces of a length are numbered in groups by a hash, so that a very common
    length is spread over many tasks.
    """
    groups = 1 + pieces.count() // 200_000
    rows = pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece"), F.lit(groups)))
    sizes = stored(rows.groupBy("length", "part").count(), "packing")
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.withColumn("before", F.coalesce(before, F.lit(0)))
    counts = np.zeros(SEQUENCE + 1, np.int64)
    for length, count in sizes.groupBy("length").agg(F.sum("count")).collect():
        counts[length] = count
    shared = pieces.sparkSession.sparkContext.broadcast(plan_packing(counts))
    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = shared.value
        for batch in batches:
            key = (batch.column("length").to_numpy() << 40) + batch.column("rank").to_numpy()
            at = np.searchsorted(plan.key, key, "right") - 1
            found = [pa.array(plan.sequence[at] + key - plan.key[at]), pa.array(plan.offset[at])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found], [*names, "sequence_id", "offset"])

    number = F.row_number().over(Window.partitionBy("length", "part").orderBy("id", "piece")) - 1
    ranked = rows.withColumn("number", number).join(sizes.drop("count"), ["length", "part"])
    ranked = ranked.select(*names, (F.col("number") + F.col("before")).alias("rank"))
    kinds = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    return ranked.mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenises and packs every row of `docs`; null texts are empty, and repeated rows are packed each.

    `tokenizer` is a tokenizer file; by default the byte-pair one in the folder
    that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = stored(token_pieces(docs, tokenizer, id_column, text_column), "packing")
    return pack_pieces(pieces).withColumnRenamed("id", id_column)


def run_packing(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"))
