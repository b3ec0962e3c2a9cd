"""Prepare a folder's documents for training, stage by stage.

Each stage is a function ``(spark, docs, folder) -> DataFrame`` over all that
its predecessor kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tiplake.llm import language, leaks, packing, simhash, toxicity
from tiplake.llm.queries import ranks_path
from tiplake.session import checkpoint_root, table_path


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are unlike every language of the corpus."""
    found = language.language(language.fit(docs), docs)
    return docs.where(~found["rejected"])


def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with a toxicity of 0.7 or more."""
    model = toxicity.fit(docs, spark.read.parquet(table_path(folder, "labels")))
    return docs.where(toxicity.toxicity(model, docs) < 0.7)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that copy an item of the benchmark."""
    return leaks.drop_leaks(docs, spark.read.parquet(table_path(folder, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 1024 tokens."""
    return packing.pack(docs, ranks_path())


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near-duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents. Each stage's rows are written
    to the shared folder, and the next stage reads them there."""
    docs, out = spark.read.parquet(table_path(folder, "documents")), f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
