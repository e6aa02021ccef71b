"""Exact order statistics without gathering a group into one task.

``exact_median`` sorts all values by (group, value) with range partitioning, so a
very large group is split over many tasks by the sampled range bounds. Each row's
position in the global order is its index inside its sorted partition plus the
number of rows in earlier partitions (a table with one row per partition). A
group's first position and size then give each row's rank inside its group, and
the median is the middle row, or the mean of the two middle rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eavlake.session import materialize

_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def group_ranks(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """(groups..., value, _rank, _n): 1-based rank of each value inside its group, and group size."""
    ordered = df.select(*groups, value).orderBy(*groups, value)
    ided = materialize(ordered.select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")), "ranks")
    local = ided.withColumn("_idx", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _PARTITION_SHIFT))
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = sizes.select("_pid", (F.sum("_cnt").over(Window.orderBy("_pid")) - F.col("_cnt")).alias("_off"))
    positioned = local.join(F.broadcast(offsets), "_pid").withColumn("_pos", F.col("_off") + F.col("_idx"))
    bounds = positioned.groupBy(*groups).agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_n"))
    return (positioned.join(bounds, groups)
            .select(*groups, value, (F.col("_pos") - F.col("_start") + 1).alias("_rank"), "_n"))


def exact_median(df: DataFrame, groups: list[str], value: str, out: str = "median") -> DataFrame:
    """One row per group with the exact median of ``value`` (mean of the two middle values) and ``n``."""
    ranked = group_ranks(df, groups, value)
    n, r = F.col("_n"), F.col("_rank")
    middle = (r == F.floor((n + 1) / 2)) | (r == F.floor(n / 2) + 1)
    return ranked.where(middle).groupBy(*groups).agg(
        F.avg(F.col(value).cast("double")).alias(out), F.first("_n").alias("n"))


def running_sums(df: DataFrame, groups: list[str], order: list[Column], value: str) -> DataFrame:
    """Adds ``rank`` (from 1), ``running`` and ``total`` of ``value`` by the given order inside each group.

    Rows are sorted over many tasks; each part of a group starts from the sums of the parts before it.
    """
    parts = materialize(df.orderBy(*groups, *order).withColumn("_part", F.spark_partition_id()), "running_sums")
    sums = parts.groupBy(*groups, "_part").agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_sum"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*groups, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows"),
                         F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_sum"), F.sum("_sum").over(Window.partitionBy(*groups)).alias("total"))
    inside = Window.partitionBy(*groups, "_part").orderBy(*order)
    placed = parts.withColumn("_row", F.row_number().over(inside)).withColumn(
        "_run", F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    return placed.join(starts, [*groups, "_part"]).select(
        *df.columns, (F.col("_row") + F.col("_rows")).alias("rank"), (F.col("_run") + F.col("_sum")).alias("running"), "total")
