"""From raw documents to token files, in five stages.

Each stage takes the documents that the one before it kept and returns a
DataFrame with the same columns; the last returns what the token files hold.
Between stages the rows are written and read back, so a lost executor costs
no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tendero.llm import decontamination, mixing, quality, queries, simhash
from tendero.llm.storage import saved


def well_written(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text surprises a model of trusted text no more than their language allows."""
    trusted = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1")
    return quality.judged(docs, trusted, into="_quality").where("_quality.good").drop("_quality")


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs, words=3, max_bits=2)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.decontaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them; one taken twice gives two rows."""
    return mixing.take(mixing.mix(docs, mixing.word_count(), (3, 1, 2), into="_mix"), into="_mix")


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token files' content: each document's place, number of ids and their checksum."""
    return queries.tokens_of(docs)


STAGES = [
    ("quality classifier", well_written),
    ("SimHash near-dedup", distinct_texts),
    ("benchmark decontamination", free_of_benchmarks),
    ("mixing sources to target weights", mixed),
    ("token-ID output", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-").lower())
    return STAGES[-1][1](spark, docs, folder)
