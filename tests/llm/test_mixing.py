import math

from pyspark.sql import functions as F

from eavlake.llm.mixing import mix, poisson_levels, source_rates


def corpus(spark):
    big = F.when(F.col("id") < 6000, "big").when(F.col("id") < 7500, "mid").when(F.col("id") < 7800, "small")
    return spark.range(8000).select(F.col("id").alias("doc_id"), big.alias("source"), F.lit("abcd").alias("text"), F.lit(1).alias("rate"))


def test_shares_meet_targets(spark):
    targets = spark.createDataFrame([("big", 2.0), ("small", 1.0), (None, 1.0), ("absent", 4.0), ("mid", 0.0)], "source string, weight double")
    docs = corpus(spark)
    mixed = mix(docs, "doc_id", "source", "text", targets)
    assert mixed.columns == [*docs.columns, "copy"]
    got = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert got.keys() == {"big", "small", None}
    for source, want in {"big": 4000, "small": 2000, None: 2000}.items():
        assert abs(got[source] - want) < 5 * math.sqrt(want)
    copies = [r.copy for r in mixed.where("doc_id = 7777").collect()]
    assert sorted(copies) == list(range(1, len(copies) + 1))


def test_default_weights_flatten_sources_and_reruns_agree(spark):
    docs = corpus(spark)
    rates = {r.source: r.rate for r in source_rates(docs, "source", "text").collect()}
    assert rates["big"] < 1 < rates["mid"] < rates["small"] < rates[None]
    key = lambda seed: sorted(map(tuple, mix(docs.repartition(3), "doc_id", "source", "text", seed=seed).select("doc_id", "copy").collect()))
    assert key(1) == key(1) != key(2)


def test_levels_are_the_poisson_distribution(spark):
    for rate in (0.01, 1.0, 40.0, 2000.0):
        levels = spark.range(1).select(poisson_levels(F.lit(rate)).alias("x")).first().x
        exact = [math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in range(len(levels))]
        assert all(abs(level - sum(exact[:k + 1])) < 1e-9 for k, level in list(enumerate(levels))[::17])
        assert 1 - levels[-1] < 1e-9


def test_nulls_and_empty_table(spark):
    docs = spark.createDataFrame([(None, None, None), (1, "a", "")], "doc_id long, source string, text string")
    found = [mix(docs, "doc_id", "source", "text", exponent=1.0, seed=seed).collect() for seed in range(8)]
    assert {(r.doc_id, r.source, r.text) for rows in found for r in rows} == {(None, None, None), (1, "a", "")}
    assert mix(docs.limit(0), "doc_id", "source", "text").count() == 0


def test_input_column_named_copy_gives_way(spark):
    docs = spark.createDataFrame([(1, "a", "x", "old")], "doc_id long, source string, text string, copy string")
    assert dict(mix(docs, "doc_id", "source", "text").dtypes)["copy"] == "int"
