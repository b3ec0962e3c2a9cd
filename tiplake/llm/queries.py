"""The text operators applied to the tables of a folder.

Each function takes the session and the folder that holds ``documents``,
``labels``, ``pages``, ``embeddings`` and ``benchmark`` as Parquet, covers the
whole table, and returns one row per input row unless it says otherwise.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiplake.llm import language, leaks, packing, quality, sharding, simhash, topk, toxicity, warc, whitening
from tiplake.session import checkpoint_root, table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def fold(parts: int, id_column: str = "doc_id") -> F.Column:
    """Which of ``parts`` folds a row is in, by its id; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % parts, F.lit(0))


def ranks_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: four-word
    shingles, at most four differing bits."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and read the records back."""
    archive = f"{checkpoint_root(spark)}/web-archive-{uuid.uuid4().hex}"
    warc.write_archive(_table(spark, folder, "pages"), archive, revisit_bytes=100)
    return warc.read_archive(spark, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside fold 1 of 3."""
    docs = _table(spark, folder, "documents")
    model = toxicity.fit(docs, _table(spark, folder, "labels").where(fold(3) != 1))
    return (docs.select("doc_id", (fold(3) == 1).alias("held_out"), toxicity.toxicity(model, docs).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight contiguous shards of all documents with nearly equal bytes."""
    return sharding.shard_by_bytes(_table(spark, folder, "documents"), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned outside fold 0 of 5."""
    docs = _table(spark, folder, "documents")
    model = language.fit(docs.where(fold(5) != 0))
    return (docs.select("doc_id", (fold(5) == 0).alias("held_out"), language.language(model, docs).alias("x"))
            .select("doc_id", "held_out", F.col("x.lang").alias("lang_pred"), "x.score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best partners of every hundredth vector among all others, one
    row for each."""
    vectors = topk.whole_vectors(_table(spark, folder, "embeddings"))
    return topk.top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 1024 tokens, one row per piece."""
    return packing.pack(_table(spark, folder, "documents"), ranks_path(), capacity=1024, end_id=0).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that copy a benchmark item, one row per document and item."""
    return leaks.leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality.judge(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors on their 16 leading components, one row for each. The
    deviation is null where a long cannot hold it."""
    vectors = whitening.whole_vectors(_table(spark, folder, "embeddings"))
    return whitening.whiten(vectors, components=16).withColumn("deviation", F.expr("try_cast(deviation AS long)"))
