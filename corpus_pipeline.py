"""From raw documents to token files, in five stages.

Each stage reads what its predecessor kept, as Parquet, and returns documents
with the same columns; the last one returns the place of each document in the
token files that it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fieldwork.llm import decontamination, mixing, quality, simhash, token_files
from fieldwork.session import scratch_path
from fieldwork.tables import load_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules; the trees learn from the labelled documents among them."""
    return quality.keep_good(docs, quality.fit_quality(docs, load_table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontamination.drop_leaks(docs, load_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target shares."""
    return mixing.repeat_documents(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of the mixed corpus, and where each document lies in them."""
    return token_files.token_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
