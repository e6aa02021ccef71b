"""Last-value-per-key resolution: the read side of the keyed upsert.

``max_by(struct(values), struct(order))`` keeps the values of the latest row of each
key. It is a declarative aggregate, so Spark runs a partial aggregate before the
shuffle (re-sent rows collapse on the map side) and a final one after it. Keys are
always the full entity key, never a coarse (project, file) key, so one very large
model spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TASK_ROWS = 500_000  # rows that one task sorts


def latest_by_key(df: DataFrame, keys: list[str], order: Column, values: list[str]) -> DataFrame:
    """One row per key with ``values`` taken from the row of greatest ``order`` (nulls included)."""
    winner = F.max_by(F.struct(*values), order).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col("_w")[v].alias(v) for v in values])


def earliest_by_key(df: DataFrame, keys: list[str], order: Column, values: list[str]) -> DataFrame:
    """One row per key with ``values`` taken from the row of smallest ``order``."""
    winner = F.min_by(F.struct(*values), order).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col("_w")[v].alias(v) for v in values])


def deal_slices(df: DataFrame, keys: list[str], slices: int) -> DataFrame:
    """Deal rows that came from ``slices`` slices of text by key over as many tasks, if the session shuffles to fewer.

    A task then resolves about the rows of one slice, however large the input is. Otherwise rows stay as they
    are, and those of equal keys are reduced before they are shuffled.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(slices, *keys) if slices > tasks else df


def deal_by_key(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """Deal ``rows`` rows by key over so many tasks that none gets many more than ``TASK_ROWS``.

    Resolving rows with text values sorts them. Without this, a task sorts a whole file split, and then
    all that it gets from the others, which unfold to many times their stored size. Few rows stay as they are.
    """
    if rows <= TASK_ROWS:
        return df
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS)), *keys)
