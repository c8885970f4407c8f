"""Quality rules by repetition coverage.

Rolling hashes of several n-gram lengths find the n-grams that a text holds
more than once; the characters inside them, and inside repeated lines, are
measured against limits. Long n-grams may cover less than short ones, as they
repeat by chance less often.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import words as w

SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class QualityLimits:
    """Limits of the rules; shares are of the characters in words.

    min_words: shorter texts fail. repeat_window, max_repeat_percent: at most this
    share of words may lie in windows of that many words found twice or more.
    max_covered: for each n-gram length, the share that repeated n-grams may
    cover. max_line_share: the same for repeated lines. max_symbol_share: share
    of symbol characters.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_covered: dict[int, float] = field(default_factory=lambda: {6: 0.19, 8: 0.17, 10: 0.15})
    max_line_share: float = 0.2
    max_symbol_share: float = 0.1


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks the keys found more than once, and all but one of each."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    later = np.zeros(len(keys), bool)
    later[order[1:]] = same
    found = later.copy()
    found[order[:-1]] |= same
    return found, later


def _measures(texts: pa.Array, limits: QualityLimits) -> dict[str, np.ndarray]:
    words = w.words_of(texts)
    data, counts, n = words.data, words.counts, len(words.starts)
    text_of = words.text_of
    points = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=points[1:])
    chars = points[words.ends] - points[words.starts]
    word_chars = w.sums(chars, words.first)
    salted = w.hashes(words) + w.mix(text_of.astype(np.uint64))

    def in_repeats(size: int) -> np.ndarray:
        at = w.window_starts(words, size)
        found, _ = repeated(w.windows(salted, size)[at])
        return w.covered(n, at[found], size)

    symbols = np.zeros(256, bool)
    symbols[list(SYMBOLS)] = True
    lines = w.split(data, words.texts, w.NEW_LINE)
    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(words.starts, lines.ends)
    _, later = repeated(w.hashes(lines) + w.mix(lines.text_of.astype(np.uint64)))
    later &= has_word
    lines_chars = np.zeros(len(chars) + 1, np.int64)
    np.cumsum(chars, out=lines_chars[1:])
    in_line = lines_chars[np.searchsorted(words.starts, lines.ends)] - lines_chars[np.searchsorted(words.starts, lines.starts)]

    found = {
        "n_words": counts,
        "word_chars": word_chars,
        "n_symbols": w.sums(symbols[data], words.texts),
        "n_dup_lines": w.sums(later, lines.first),
        "n_repeat_words": w.sums(in_repeats(limits.repeat_window), words.first),
    }
    base_failed = (counts < limits.min_words) | (100 * found["n_repeat_words"] > limits.max_repeat_percent * counts)
    total = np.maximum(word_chars, 1)
    line_share = w.sums(np.where(later, in_line, 0), lines.first) / total
    good = (line_share <= limits.max_line_share) & (found["n_symbols"] <= limits.max_symbol_share * total)
    widest = np.zeros(len(counts))
    for size, most in limits.max_covered.items():
        share = w.sums(np.where(in_repeats(size), chars, 0), words.first) / total
        widest = np.maximum(widest, share)
        good &= share <= most
    return found | {"base_failed": base_failed, "kept": ~base_failed & good, "line_share": line_share, "covered_share": widest}


MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, line_share double, covered_share double"
)


def measure_quality(docs: DataFrame, limits: QualityLimits | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of measures per input row: the id, counts, `base_failed` and `kept`.

    Null and empty texts have no words and fail; repeated rows each get a row.
    Other columns of the input are not read.
    """
    limits = limits or QualityLimits()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.sliced(batches, "text"):
            found = _measures(batch.column("text"), limits)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, found.values())], ["id", *found])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(measure, f"id {dict(rows.dtypes)['id']}, {MEASURES}").withColumnRenamed("id", id_column)


def keep_good_documents(docs: DataFrame, limits: QualityLimits | None = None, text_column: str = "text") -> DataFrame:
    """The rows of `docs` whose text passes all rules, with all their columns unchanged."""
    limits = limits or QualityLimits()

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.sliced(batches, text_column):
            yield batch.filter(pa.array(_measures(batch.column(text_column), limits)["kept"]))

    return docs.mapInArrow(keep, docs.schema)


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures and verdict for every document."""
    return measure_quality(spark.read.parquet(f"{root}/documents.parquet"))
