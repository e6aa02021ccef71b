"""A keyed store of model blobs: bytes and metadata headers by container and full blob id."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "container string, blob_id string, stored_at timestamp, request_id bigint, content binary, headers map<string,string>, bucket int"
KEY, VERSION = ["container", "blob_id"], ["stored_at", "request_id"]
BUCKETS = 16
FOUND, NO_ID, NOT_STORED = 200, 400, 500


class BlobStore:
    """Blobs below ``root``, in hash buckets of their key. A later blob replaces an earlier one of the same key.

    Container and id compare whole and exactly, so ``a/x.gz`` and ``b/x.gz`` are two blobs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.folder = spark, os.path.join(root, "blobs")

    def _read(self) -> DataFrame:
        return self.spark.read.schema(SCHEMA).parquet(self.folder)

    def put(self, blobs: DataFrame) -> None:
        """Store blobs: container, blob_id, stored_at, request_id, content and headers. Storing them again adds nothing."""
        keyed = blobs.withColumn("bucket", F.pmod(F.xxhash64(*KEY), F.lit(BUCKETS)).cast("int")).select(*self._columns())
        writer = lambda rows: rows.write.mode("append").partitionBy("bucket").parquet(self.folder)
        writer(self.spark.createDataFrame([], SCHEMA))  # makes the folder of a new store
        writer(keyed.join(self._read().select(*KEY, *VERSION), [*KEY, *VERSION], "left_anti").select(*self._columns()))

    def _columns(self) -> list[str]:
        return self.spark.createDataFrame([], SCHEMA).columns

    def fetch(self, wanted: DataFrame) -> DataFrame:
        """One row per wanted (container, blob_id): status, and content and headers where the status is 200.

        The latest version of each blob is found without reading any content.
        """
        wanted = wanted.select(*KEY).distinct()
        latest = self._read().join(wanted, KEY, "left_semi").groupBy(*KEY).agg(F.max(F.struct(*VERSION)).alias("_v"))
        latest = latest.select(*KEY, *[F.col(f"_v.{name}").alias(name) for name in VERSION])
        blobs = self._read().join(latest, [*KEY, *VERSION]).where("blob_id != ''").select(*KEY, "content", "headers", F.lit(FOUND).alias("_found"))
        status = F.when(F.coalesce("blob_id", F.lit("")) == "", NO_ID).otherwise(F.coalesce("_found", F.lit(NOT_STORED)))
        return wanted.join(blobs, KEY, "left").select(*KEY, status.alias("status"), "content", "headers")
