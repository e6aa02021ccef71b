"""Connected components of a link table, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavlake.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: rows (node, root), roots themselves left out.

    ``links`` has two columns of one orderable type, one row per link, in any order and with
    repeats. Each round points every node's larger neighbours at its smallest neighbour and then
    every node's smaller neighbours at the smallest of them (alternating stars), so the rounds grow
    with the logarithm of the longest chain. A hub's neighbours are never gathered: its smallest one
    is a partial aggregate that is joined back. An empty table gives an empty table.
    """
    a, b = links.columns
    edges = materialize(_ordered(links.select(F.col(a).alias("u"), F.col(b).alias("v"))), "components")
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = _ordered(large)
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = _ordered(small.unionByName(least.select("u", F.col("m").alias("v"))))
        edges = materialize(small, "components")
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links, larger node first."""
    return links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _state(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum: equal before and after a round once nothing moves."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
