import os

import numpy as np
from pyspark.sql import functions as F

from eavlake.llm.jobs import document_quality
from eavlake.llm.quality import ABSTAIN, fit_quality, labeller_accuracies


def test_agrees_with_held_out_labels(spark, sf_mid):
    labels = spark.read.parquet(os.path.join(sf_mid, "labels.parquet"))
    rows = document_quality(spark, sf_mid).join(labels, "doc_id").collect()
    kept_good = np.mean([r.keep for r in rows if r.quality == 1])
    dropped_bad = np.mean([not r.keep for r in rows if r.quality == 0])
    assert kept_good >= 0.99 and dropped_bad >= 0.9


def test_estimates_planted_accuracies():
    rng = np.random.default_rng(2)
    truth = rng.random(40000) < 0.7
    accuracy = np.array([0.95, 0.8, 0.7, 0.9])
    votes = np.where(rng.random((40000, 4)) < accuracy, truth[:, None], ~truth[:, None]).astype(int)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    prior, right = labeller_accuracies(patterns, counts.astype(float), 200)
    assert abs(prior - 0.7) < 0.03 and np.abs(right - accuracy).max() < 0.04


def test_odd_texts_and_empty_table(spark):
    good = "The cat sat on the mat and looked at the dog in the garden of a friend from town that day.\n"
    texts = [None, "", " \n", "| " * 50, "ab", good, good + good, good * 3000, good]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "score long, text string, keep map<string,int>")
    model = fit_quality(docs, F.col("text"))
    scores = [r[0] for r in docs.orderBy("score").select(model.score(F.col("text"))).collect()]
    assert scores[:3] == [0, 0, 0] and all(0 <= s <= 1 for s in scores) and scores[5] == scores[8]
    empty = fit_quality(docs.limit(0), F.col("text"))
    assert docs.where("score = 5").select(empty.score(F.col("text"))).first()[0] == 0.5
