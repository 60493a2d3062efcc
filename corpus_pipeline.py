"""From raw documents to token ids: quality, duplicates, source weights, encoding.

``run(spark, folder)`` applies the stages of ``STAGES`` in order to the table ``documents``.
Each stage takes the session, the documents and the folder of tables. What a stage returns is
written as Parquet and read again for the next, so a restart after a lost job costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.llm import bpe, exact_dedup, mixing, quality, simhash
from kibble.sources.tables import read_table, work_dir


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.accepted(docs, read_table(spark, folder, "labels"))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with the same text."""
    return exact_dedup.drop_copies(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_copies(docs)


def weighted_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's weight asks for; a repeated document is a repeated row."""
    return mixing.mixed(docs, F.array("source"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document of the mix, which decode to its text."""
    encoded = bpe.with_token_ids(docs.select("doc_id", "lang", "source", "text"), bpe.default_tokenizer())
    return encoded.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", distinct_texts),
    ("SimHash near-dedup", distinct_contents),
    ("mixing sources to target weights", weighted_mix),
    ("BPE encoding and decoding", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder``."""
    docs, work = read_table(spark, folder, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
