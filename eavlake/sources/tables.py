"""Batch readers for the landed input tables.

Each table is a Parquet data set ``<data_dir>/<name>.parquet``. Readers select only
the columns their consumers use, so the scan reads no more than it must.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

TOPIC_COLUMNS = ["topic_partition", "msg_offset", "kafka_ts", "msg_key", "payload"]
SLICE_BYTES = 16 << 20  # text that one task parses


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def text_slices(df: DataFrame) -> int:
    """How many slices of ``SLICE_BYTES`` the texts of an input fill, at least one."""
    texts = [F.coalesce(F.octet_length(f"`{f.name}`"), F.lit(0)) for f in df.schema.fields if isinstance(f.dataType, StringType)]
    size = df.agg(F.sum(sum(texts, F.lit(0).cast("long")))).first()[0] or 0
    return max(1, -(-size // SLICE_BYTES))


def slices_of(spark: SparkSession, data_dir: str, *names: str) -> int:
    """How many slices the texts of some tables fill together."""
    return sum(text_slices(read_table(spark, data_dir, name)) for name in names)


def spread(df: DataFrame) -> DataFrame:
    """Spread an input over all cores, and a large one over more tasks, each with a slice of its texts.

    Landed texts are stored well compressed and unfold into many rows: a topic record carries up to
    1000 items, a property bag a row per property. One split of a large file would fill a task's
    memory with them, and a small table of one split would be parsed by a single task.
    """
    spark = df.sparkSession
    cores = int(spark.conf.get("spark.default.parallelism", None) or spark.sparkContext.defaultParallelism)
    splits, slices = df.rdd.getNumPartitions(), text_slices(df)
    if slices > max(splits, cores):
        return df.repartition(slices, *df.columns)  # by hash: dealing rows out in turn would sort them first
    return df.repartition(cores) if splits < cores else df


def lca_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records of the LCA result topic."""
    return spread(read_table(spark, data_dir, "lca_messages", TOPIC_COLUMNS))


def cost_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records of the cost result topic."""
    return spread(read_table(spark, data_dir, "cost_messages", TOPIC_COLUMNS))


def ifc_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed upload-notice records (payload = object URL)."""
    return read_table(spark, data_dir, "ifc_notices", TOPIC_COLUMNS)


def property_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element property bags as the model reader emits them."""
    return spread(read_table(spark, data_dir, "property_bags"))


def eav_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HTTP bodies posted to the EAV storage API."""
    return spread(read_table(spark, data_dir, "eav_posts"))


def stored_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Object-store listing of uploaded model files with their user metadata."""
    return read_table(spark, data_dir, "stored_objects")


def ifc_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical lines of the stored STEP model files."""
    return spread(read_table(spark, data_dir, "ifc_lines"))


def upload_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blob registration requests for converted model geometry."""
    return read_table(spark, data_dir, "upload_requests")
