"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents its predecessor kept and the folder of the tables, and
returns a DataFrame; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eavlake.llm import mixing, packing, passages, quality, simhash
from eavlake.session import materialize
from eavlake.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a scorer fitted to this corpus finds poor, empty ones included."""
    model = quality.fit_quality(docs, F.col("text"))
    return docs.where(model.score(F.col("text")) >= quality.KEEP_FROM)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    text_hash = F.xxhash64("text")
    found = simhash.near_duplicates(docs, F.struct("doc_id", text_hash.alias("text_hash")), F.col("text"))
    first = found.select("component_id.*").distinct().select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_hash"))
    return docs.withColumn("_text", text_hash).join(first, same, "left_semi").dropDuplicates(["doc_id", "_text"]).drop("_text")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has; drop texts of which nothing is left."""
    ranges = passages.repeated_passages(docs, "doc_id", "text")
    cut = passages.without_passages(docs, ranges, "doc_id", "text").where(F.length(F.trim("text")) > 0)
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Thin out large sources and repeat small ones, in random order."""
    return mixing.mix(docs, "doc_id", "source", "text").drop("copy")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces placed in training sequences of at most 4096 tokens."""
    return packing.pack(docs, F.col("text"), ["doc_id"], os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``<data_dir>/documents.parquet``, each written as Parquet and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
