import numpy as np
import pytest
from pyspark.sql import functions as F

from eavlake.llm.search import TopK, exact_top_k


def slow_top(rows, k):
    rows = [(i, v) for i, v in rows if v is not None and None not in v]
    best = {q: sorted((-int(np.dot(a, b)), i) for i, b in rows if i != q)[:k] for q, a in rows if q % 10 == 0}
    return {(q, n + 1, i, -s) for q, found in best.items() for n, (s, i) in enumerate(found)}


def test_matches_brute_force_in_blocks(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(0, 300, (6, 20))
    rows = [(i, (centres[i % 6] + rng.normal(0, 40, 20)).astype(int).tolist()) for i in range(1500)]
    rows += [(i, rows[30][1]) for i in range(2000, 2040)] + [(3000, None), (3010, [1] * 19 + [None]), (3020, [0] * 20)]
    frame = spark.createDataFrame(rows, "vec_id long, score array<long>").repartition(4)
    got = exact_top_k(frame, "vec_id", F.col("score"), F.col("vec_id") % 10 == 0, 7, block=30).collect()
    assert {tuple(r) for r in got} == slow_top(rows, 7) and len(got) == len(set(got))


def test_few_or_no_vectors_and_large_values(spark):
    rows = [(0, [2**30, -1]), (1, [2**31, 5]), (2, [-7, 2**29])]
    frame = spark.createDataFrame(rows, "vec_id long, v array<long>")
    got = exact_top_k(frame, "vec_id", F.col("v"), F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in got} == slow_top(rows, 10)
    assert exact_top_k(frame.limit(0), "vec_id", F.col("v"), F.lit(True)).count() == 0


def test_bounds_rule_out_most_pairs(spark, monkeypatch):
    rng = np.random.default_rng(3)
    vectors = np.cumsum(rng.normal(0, 90, (3000, 64)), 1).astype(int)  # neighbouring components are alike
    search = TopK(np.arange(20), vectors[:20], 10)
    for at in range(0, 3000, 500):
        search.offer(np.arange(at, at + 500), vectors[at:at + 500])
    scores, scored = [], TopK(np.arange(20), vectors[:20], 10, search.scores[:, -1])
    monkeypatch.setattr(np, "flatnonzero", lambda x, real=np.flatnonzero: scores.append(len(real(x))) or real(x))
    scored.offer(np.arange(3000), vectors)
    assert sum(scores) < 0.2 * 20 * 3000 and (scored.found == search.found).all()


def test_vectors_of_different_length_are_refused(spark):
    frame = spark.createDataFrame([(0, [1, 2]), (1, [1])], "vec_id long, v array<long>").coalesce(1)
    with pytest.raises(Exception, match="differ in length"):
        exact_top_k(frame, "vec_id", F.col("v"), F.lit(True)).collect()
