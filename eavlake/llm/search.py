"""Exact top-k search by inner product, pruned by segment statistics at several resolutions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eavlake.session import materialize

RESOLUTIONS = (4, 16, 32)  # segments per vector, coarse to fine
ROWS = 1024
FIRST_ROWS = 4096  # candidates compared first, for scores to prune by
EXACT_FLOAT = 2.0 ** 52


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled means and deviations of each vector's segments.

    The product of two vectors' statistics bounds their inner product from above: a segment adds the
    product of its sums over its length, and at most the product of its deviations' norms. In terms of
    distance, |a - b|^2 = |a|^2 + |b|^2 - 2ab is bounded from below.
    """
    parts = np.array_split(vectors, segments, axis=1)
    means = [p.mean(1) * np.sqrt(p.shape[1]) for p in parts if p.shape[1]]
    spread = [np.linalg.norm(p - p.mean(1, keepdims=True), axis=1) for p in parts if p.shape[1]]
    return np.stack([*means, *spread], axis=1)


class TopK:
    """The k best candidates of each query so far, by score and then by smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, reached: np.ndarray | None = None):
        """``reached``: for each query, a score that k candidates are known to reach."""
        self.ids, self.vectors, self.k = ids, vectors, k
        self.statistics = {s: segment_statistics(vectors.astype(float), s) for s in RESOLUTIONS}
        self.scores = np.full((len(ids), k), -np.iinfo(np.int64).max)  # can be negated
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)
        self.reached = self.scores[:, -1].copy() if reached is None else reached

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare candidates with all queries; only pairs that no bound rules out get exact scores."""
        floats, needed = vectors.astype(float), np.maximum(self.reached, self.scores[:, -1])
        open_ = self.ids[:, None] != ids
        for segments in RESOLUTIONS:
            bound = self.statistics[segments] @ segment_statistics(floats, segments).T
            open_ &= bound + np.abs(bound) * 1e-9 + 1 >= needed.astype(float)[:, None]
            if not open_.any():
                return
        own = self.vectors
        if float(np.abs(own).max()) * float(np.abs(vectors).max()) * vectors.shape[1] < EXACT_FLOAT:
            own, vectors = own.astype(float), floats
        for row in np.flatnonzero(open_.any(1)):
            others = np.flatnonzero(open_[row])
            score = (vectors[others] @ own[row]).astype(np.int64)
            keep = score >= needed[row]
            if keep.any():
                scores, names = np.concatenate([self.scores[row], score[keep]]), np.concatenate([self.found[row], ids[others[keep]]])
                best = np.lexsort((names, -scores))[:self.k]
                self.scores[row], self.found[row] = scores[best], names[best]


def exact_top_k(vectors: DataFrame, vec_id: str, components: Column, is_query: Column, k: int = 10, block: int = 4096) -> DataFrame:
    """The k rows with the highest inner product for each query row: query_id, rank (from 1), vec_id, score.

    ``components`` is an array of longs; rows where it or the id is null, or which hold a null, take no
    part, nor does a row in its own search. Ties go to the smaller id. Vectors must be of one length;
    an id that occurs again is a candidate again.

    Queries are taken in blocks of ``block`` rows, which bounds what is sent to every task; each block
    is one pass over the candidates. A task keeps k candidates per query, and the results of all tasks
    are ranked per query. Before each pass, ``FIRST_ROWS`` candidates show which score k rows reach at
    least, so that the bounds can rule out pairs from the start.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), components.alias("v"), is_query.alias("q"))
    rows = materialize(rows.where("vec_id IS NOT NULL AND v IS NOT NULL AND NOT exists(v, x -> x IS NULL)"), "search")
    ends = rows.where("q").select("vec_id").repartitionByRange("vec_id").withColumn("task", F.spark_partition_id())
    ends = materialize(ends, "search")
    place = F.row_number().over(Window.partitionBy("task").orderBy("vec_id"))
    cuts = sorted(r.vec_id for r in ends.select("vec_id", "task", place.alias("n")).where(F.col("n") % block == 1).collect())
    found, first = None, rows.select("vec_id", "v").limit(FIRST_ROWS).toArrow().combine_chunks() if cuts else None
    for start, end in zip(cuts, [*cuts[1:], None], strict=False):
        inside = F.col("q") & (F.col("vec_id") >= start) & (F.lit(True) if end is None else F.col("vec_id") < end)
        queries = rows.where(inside).select("vec_id", "v").toArrow()
        asked = queries["vec_id"].to_numpy(), as_matrix(queries["v"].combine_chunks())
        trial = TopK(*asked, k)
        for part in first.to_batches(ROWS):
            trial.offer(part["vec_id"].to_numpy(), as_matrix(part["v"]))
        shared = spark.sparkContext.broadcast((*asked, k, trial.scores[:, -1]))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            best = TopK(*shared.value)
            for batch in batches:
                for part in (batch.slice(i, ROWS) for i in range(0, len(batch), ROWS)):
                    best.offer(part["vec_id"].to_numpy(), as_matrix(part["v"]))
            row, column = np.nonzero(best.found != np.iinfo(np.int64).max)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (best.ids[row], best.found[row, column], best.scores[row, column])],
                                             names=["query_id", "vec_id", "score"])

        part = rows.select("vec_id", "v").mapInArrow(search, "query_id long, vec_id long, score long")
        part = materialize(part, "search")
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def as_matrix(lists: pa.Array) -> np.ndarray:
    """Lists of one length as rows."""
    if len(set(lists.value_lengths().to_pylist())) > 1:
        raise ValueError("vectors differ in length")
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(lists), -1) if len(lists) else np.zeros((0, 1), np.int64)
