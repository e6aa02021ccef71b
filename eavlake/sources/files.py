"""Reader of stored STEP model files.

``step_lines`` gives raw ``.ifc`` files the shape of the ``ifc_lines`` table
(object_id, line_no, line). Spark's text reader splits large files across tasks
(lines crossing a split boundary stay whole); a line's number is recovered from
its split's start offset and its position inside the split, with consecutive
numbers computed from per-partition counts, so no file is read by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eavlake.session import materialize

_PARTITION_SHIFT = 33


def step_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the STEP files under ``path`` as (object_id, line_no, line), 1-based per file."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("object_id"), F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"))
    ordered = raw.select("*", F.monotonically_increasing_id().alias("_mid")).orderBy("object_id", "_block", "_mid")
    ided = materialize(ordered.select("object_id", "line", F.spark_partition_id().alias("_pid"),
                                      F.monotonically_increasing_id().alias("_gid")), "step_lines")
    local = ided.withColumn("_idx", F.col("_gid") - F.shiftleft(F.col("_pid").cast("bigint"), _PARTITION_SHIFT))
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = sizes.select("_pid", (F.sum("_cnt").over(Window.orderBy("_pid")) - F.col("_cnt")).alias("_off"))
    pos = local.join(F.broadcast(offsets), "_pid").withColumn("_pos", F.col("_off") + F.col("_idx"))
    starts = pos.groupBy("object_id").agg(F.min("_pos").alias("_start"))
    return pos.join(starts, "object_id").select(
        "object_id", (F.col("_pos") - F.col("_start") + 1).alias("line_no"), "line")
