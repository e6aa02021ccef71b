"""Joins on coarse keys, such as a model file or version, of which one may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavlake.session import materialize

BROADCAST_ROWS = 200_000
SALTS = 32


def join_few(rows: DataFrame, few: DataFrame, key: list[str], spread_by: str, how: str = "inner") -> DataFrame:
    """Join many rows with a table of one row per coarse ``key``, without gathering a key's rows.

    ``few`` is computed first. With up to ``BROADCAST_ROWS`` rows it is sent to every task; a larger one is
    repeated ``SALTS`` times, and the rows of a key are spread over the copies by their ``spread_by`` column.
    """
    few = materialize(few, "join")
    if few.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(few), key, how)
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(SALTS)).cast("int"))
    copies = few.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(copies, [*key, "_salt"], how).drop("_salt")
