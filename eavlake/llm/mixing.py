"""Mixing of sources to target weights by Poisson replication, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eavlake.session import materialize


def source_rates(docs: DataFrame, source: str, text: str, targets: DataFrame | None = None, exponent: float = 0.5) -> DataFrame:
    """How often each source's documents should occur on average for the mixture to meet its targets.

    Sizes are code points, plus one per document. ``targets`` has the columns source and weight;
    unlisted sources get weight zero. Without it a source's weight is its size to the power of
    ``exponent``: 1 keeps the proportions, 0 gives all sources the same share. The mixture is as
    large as the corpus. A null source is a source like any other.
    """
    size = F.coalesce(F.length(text), F.lit(0)).cast("long") + 1
    sizes = materialize(docs.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("size")), "mixing")
    if targets is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(exponent)))
    else:
        given = targets.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
        weighted = sizes.join(given, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").where("weight > 0")
    total = sizes.agg(F.sum("size").alias("total")).first().total
    weights = weighted.agg(F.sum("weight").alias("weights")).first().weights
    return weighted.select("source", (F.col("weight") / F.lit(weights) * F.lit(total) / F.col("size")).alias("rate"))


def poisson_levels(rate: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2 and so on, up to where the rest is negligible."""
    ends = F.ceil(rate + 12 * F.sqrt(rate) + 30)
    first = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("levels"))

    def step(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(rate / k)
        level = state["sum"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), level.alias("sum"), F.concat(state["levels"], F.array(level)).alias("levels"))

    return F.aggregate(F.sequence(F.lit(1), ends), first, step)["levels"]


def mix(docs: DataFrame, doc_id: str, source: str, text: str, targets: DataFrame | None = None,
        exponent: float = 0.5, seed: int = 0) -> DataFrame:
    """Every document as often as a Poisson draw says, in random order over all partitions.

    The mean of the draw is the rate of the document's source (see ``source_rates``), so a source's
    share meets its target on average, also below and above one copy per document. The draw inverts
    the distribution at a hash of the seed, id and text: a rerun, or a task run again, gives the same
    copies, and repeated rows share a draw. Adds the column ``copy``, from 1, in place of an input column
    of that name; an empty table gives an empty one.
    """
    rates = source_rates(docs, source, text, targets, exponent)
    levels = materialize(rates.select(F.col("source").alias("_source"), poisson_levels(F.col("rate")).alias("_levels")), "mixing")
    key = F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))
    draw = F.shiftrightunsigned(key, 11) / F.lit(2.0 ** 53)
    drawn = docs.withColumn("_draw", draw).join(levels, F.col(source).eqNullSafe(F.col("_source")))
    count = F.size(F.filter("_levels", lambda level: level <= F.col("_draw")))
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "copy"]
    copies = drawn.withColumn("_count", count).where("_count > 0").select(*columns, "_draw", F.explode(F.sequence(F.lit(1), "_count")).alias("copy"))
    place = F.xxhash64(F.lit(seed), "_draw", "copy")
    return copies.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place").drop("_place", "_draw")
