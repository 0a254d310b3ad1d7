"""From raw documents to token files: the stages of a training corpus.

Each stage takes the rows that the one before kept, and its result is written as Parquet and read
again, so that a lost executor costs at most the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmetrics.llm import decontaminate, language, mixing, simhash, tokens
from salesmetrics.session import saved


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach; null texts and those without a letter go."""
    return language.keep_known_language(docs, language.train(docs))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, repeated rows included; blank and null texts are one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages; those without words stay."""
    return decontaminate.decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sample whole documents until each source has its share of words; those without words are never taken."""
    return mixing.mixed_corpus(docs, mixing.label_weights(spark.read.parquet(f"{sf_dir}/labels.parquet")))


def token_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the mix into token files and list their documents, each repeat on its own."""
    return tokens.tokenized(docs)


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed_sources),
    ("token files", token_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
