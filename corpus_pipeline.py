"""From raw documents to packed training sequences.

Each stage takes all documents that the stage before it has kept and is written
as a table before the next one starts, so a lost executor repeats one stage at
most. `run` applies the stages to the documents of a dataset folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import decontamination, near_duplicates, packing, quality, repeats
from tidewater.llm.tables import stored


# Documents that share this percentage of their runs of words count as copies.
NEAR_DUPLICATE_PERCENT = 80


def apply_quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the repetition rules."""
    return quality.keep_good_documents(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs, min_percent=NEAR_DUPLICATE_PERCENT).select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that stand in an earlier one."""
    return repeats.cut_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that aren't contaminated with benchmark items."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark decontamination", remove_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents below `root`."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root), "corpus")
    return docs
