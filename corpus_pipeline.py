"""Prepare a text corpus for training: drop poor, repeated and benchmark documents, mix the sources, cut shards.

Each stage takes (spark, docs, folder), where `folder` holds the tables that it needs beside the documents.  The result
of a stage is written and read again before the next one starts, so a lost executor never sends the run back further.
Documents without text, or with too little of it, go in the first stage.  Empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areapulse.llm import decontamination, mixing, quality, sharding, simhash
from areapulse.llm.common import read_table, stored


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the fixed limits and the learned rules accept."""
    return quality.keep_good(docs, read_table(spark, folder, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.decontaminated(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources in their target proportions; some documents twice, some not at all."""
    return mixing.mix_documents(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document with its shard and its place there; the copies that the mix made lie apart."""
    return sharding.shard_documents(docs, shards=40, shuffled=True)


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("benchmark passages", drop_benchmark_text),
    ("source mix", mix_sources),
    ("shards", cut_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of `folder`."""
    docs = read_table(spark, folder, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, folder)
        if i + 1 < len(STAGES):
            docs = stored(docs, "stage")
    return docs
