"""SentencePiece encoding and decoding over a table of distinct marked words.

Encoding marks every space and puts one more mark before the text. Where no piece of
a model reaches from a word into the next mark, a text's ids are those of its marked
words one after the other. Each distinct marked word is therefore segmented once per
worker and slice of texts, and its ids are joined back by position.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidewater.llm import words as w

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"
# Marked words that a worker remembers; it starts anew beyond that.
TABLE_WORDS = 500_000


def _load(model: bytes) -> SentencePieceProcessor:
    """The model's processor, if its texts may be segmented word by word.

    Raises ValueError if a piece holds a mark after another character, or if the model
    rewrites texts or their spaces before it segments them.
    """
    processor = SentencePieceProcessor(model_proto=model)
    crossing = [p for p in map(processor.id_to_piece, range(processor.vocab_size())) if MARK in p.lstrip(MARK)]
    if crossing or processor.normalize(" ﬁ  A ") != f"{MARK}{MARK}ﬁ{MARK}{MARK}A{MARK}":
        raise ValueError("the model's pieces cross spaces, or it rewrites texts")
    return processor


class _Table:
    """Ids of the marked words met so far, one after the other."""

    def __init__(self, model: bytes):
        self.processor = _load(model)
        self._forget()

    def _forget(self) -> None:
        # An empty text has no ids, but an empty word still has its mark.
        self.row = {"": 0}
        self.ids = array("i", [self.processor.piece_to_id(MARK)])
        self.bounds = array("q", [0, 1])

    def look_up(self, words: pa.DictionaryArray) -> pa.LargeListArray:
        """The ids of each word, given without its first mark."""
        if len(self.row) > TABLE_WORDS:
            self._forget()
        distinct = words.dictionary.to_pylist()
        new = [word for word in distinct if word not in self.row]
        self.row.update(zip(new, range(len(self.row), len(self.row) + len(new)), strict=True))
        found = self.processor.encode(new, num_threads=1)
        self.bounds.extend(accumulate(map(len, found), initial=self.bounds.pop()))
        self.ids.extend(chain.from_iterable(found))
        rows = np.fromiter(map(self.row.__getitem__, distinct), np.int64, len(distinct))
        known = pa.LargeListArray.from_arrays(pa.array(np.array(self.bounds)), pa.array(np.array(self.ids)))
        return known.take(pa.array(rows[words.indices.to_numpy()]))


@cache
def _table(model: bytes) -> _Table:
    """One table per worker process, kept for its later tasks."""
    return _Table(model)


def _marked_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All marked words of the texts without their first mark, and each text's first."""
    data, bounds = w.text_bytes(pc.replace_substring(texts, MARK, " "))
    space = np.zeros(len(data) + 1, bool)
    space[1:] = data == 0x20
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    # A space after another character begins a word; further ones belong to that word.
    breaks = space[1:] & ~space[:-1] & ~first[:-1]
    filled = bounds[:-1][np.diff(bounds) > 0]
    starts = np.sort(np.concatenate([filled, np.flatnonzero(breaks) + 1]), kind="stable")
    kept = np.concatenate([[0], np.cumsum(~breaks)])
    offsets = np.append(kept[starts], kept[-1])
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[~breaks]))
    before = np.concatenate([[0], np.cumsum(breaks)])[bounds] + np.concatenate([[0], np.cumsum(np.diff(bounds) > 0)])
    return words.dictionary_encode(), before


def encode_texts(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id and `ids`, the text's piece ids without begin or end ids.

    `model` is the content of a model file. The ids equal those that the sentencepiece
    library gives for the whole text. Null and empty texts have no ids; repeated rows are
    encoded each.
    """
    _load(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(model)
        for batch in w.sliced(batches, "text"):
            words, first = _marked_words(batch.column("text"))
            ids = table.look_up(words)
            offsets = ids.offsets.to_numpy()[first].astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(pa.array(offsets), ids.values)], ["id", "ids"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(encode, f"id {dict(rows.dtypes)['id']}, ids array<int>").withColumnRenamed("id", id_column)


def decode_ids(tokens: DataFrame, model: bytes, ids_column: str = "ids", text_column: str = "decoded") -> DataFrame:
    """`tokens` with the text of each row's ids; null and empty lists give an empty text."""
    names = tokens.columns

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _table(model).processor
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                lists = part.column(ids_column)
                ids = lists.flatten().to_numpy().tolist()
                ends = np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy()).tolist()
                texts = [processor.decode(ids[a:b]) if b > a else "" for a, b in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*names, text_column])

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in tokens.dtypes)
    return tokens.mapInArrow(decode, f"{kinds}, `{text_column}` string")


def read_model(folder: str | None = None) -> bytes:
    """The content of the model file in `folder`, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def run_piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's piece ids and of the text that they decode to."""
    model = read_model()
    tokens = decode_ids(encode_texts(spark.read.parquet(f"{root}/documents.parquet"), model), model)
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
