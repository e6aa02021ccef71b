"""Outer-layer material proposals for elements that have no LCA result yet.

A majority-vote classifier learned with aggregations: for a feature set F, the
model is the most frequent training label per value of F, backing off to the
category's most frequent label and then the overall one. Candidate feature sets
are compared by K-fold cross-validation over all training rows: every row falls
in one fold (hash of the element id) and is predicted by the counts of the other
folds, which are the total counts minus its own fold's counts. The best candidate
is refitted on all training rows. Everything is group-bys and joins; only one
accuracy per candidate reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eavlake.plans import topics
from eavlake.plans.elements import elements_wide
from eavlake.plans.topics import ELEMENT_VERSION_KEY
from eavlake.session import checkpoint_root, materialize
from eavlake.sources import tables

LABEL = "_label"
CANDIDATE_FEATURES = [
    ["category"],
    ["category", "_style"],
    ["category", "eBKP"],
    ["category", "LoadBearing"],
    ["category", "FireRating"],
    ["category", "_style", "LoadBearing"],
]


def _style(name: Column) -> Column:
    """Style part of an element name such as 'Wall:Innen 12' -> 'Innen'."""
    return F.trim(F.regexp_extract(name, r"^[^:]*:([^0-9]*)", 1))


def _majority(train: DataFrame, keys: list[str], out: str) -> DataFrame:
    counts = train.groupBy(*keys, LABEL).agg(F.count(F.lit(1)).alias("_c"))
    # Most frequent label; ties go to the smaller label text.
    return counts.groupBy(*keys).agg(
        F.max_by(LABEL, F.struct(F.col("_c"), F.lit(0) - F.xxhash64(LABEL), F.col(LABEL))).alias(out))


def _predict(train: DataFrame, rows: DataFrame, features: list[str]) -> DataFrame:
    fine = _majority(train, features, "_p_fine")
    by_cat = _majority(train, ["category"], "_p_cat")
    overall = _majority(train.withColumn("_all", F.lit(1)), ["_all"], "_p_all")
    scored = (rows.join(fine, features, "left").join(by_cat, ["category"], "left")
              .withColumn("_all", F.lit(1)).join(overall, ["_all"], "left"))
    return scored.withColumn("predicted", F.coalesce("_p_fine", "_p_cat", "_p_all"))


FOLDS = 5


def _fold_majority(train: DataFrame, keys: list[str], out: str) -> DataFrame:
    """Most frequent label per (keys, fold) among the rows of all *other* folds."""
    total = train.groupBy(*keys, LABEL).agg(F.count(F.lit(1)).alias("_n_total"))
    own = train.groupBy(*keys, LABEL, "_fold").agg(F.count(F.lit(1)).alias("_own"))
    per_fold = total.select("*", F.explode(F.sequence(F.lit(0), F.lit(FOLDS - 1))).alias("_fold"))
    rest = (per_fold.join(own, keys + [LABEL, "_fold"], "left")
            .withColumn("_c", F.col("_n_total") - F.coalesce(F.col("_own"), F.lit(0))).where(F.col("_c") > 0))
    return rest.groupBy(*keys, "_fold").agg(
        F.max_by(LABEL, F.struct(F.col("_c"), F.lit(0) - F.xxhash64(LABEL), F.col(LABEL))).alias(out))


def _cross_validated_accuracy(train: DataFrame, features: list[str]) -> float:
    rows = train.withColumn("_all", F.lit(1))
    fine = _fold_majority(rows, features, "_p_fine")
    by_cat = _fold_majority(rows, ["category"], "_p_cat")
    overall = _fold_majority(rows, ["_all"], "_p_all")
    scored = (rows.join(fine, features + ["_fold"], "left").join(by_cat, ["category", "_fold"], "left")
              .join(overall, ["_all", "_fold"], "left")
              .withColumn("predicted", F.coalesce("_p_fine", "_p_cat", "_p_all")))
    row = scored.agg(F.avg(F.coalesce(F.col("predicted") == F.col(LABEL), F.lit(False)).cast("double"))
                     .alias("a")).first()
    return float(row["a"] or 0.0)


def material_guess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted outer-layer material per element without LCA rows, and per holdout element."""
    # Read for the labels and again for the elements without any: the topic is parsed once.
    layers = materialize(topics.current_layers(spark, data_dir).select(
        *ELEMENT_VERSION_KEY, "sequence", "mat_kbob"), "guess_layers")
    labels = layers.where((F.col("sequence") == 0) & (F.col("mat_kbob") != "")).select(
        *ELEMENT_VERSION_KEY, F.col("mat_kbob").alias(LABEL))
    wide = elements_wide(spark, data_dir).withColumn("_style", _style(F.col("Name")))
    checkpoint_root(spark)
    # Model selection reads these several times: cut them from the topic lineage once.
    wide = materialize(wide, "guess_features")
    labelled = materialize(labels.join(wide, ELEMENT_VERSION_KEY, "left").withColumn(
        "holdout", F.col("id").startswith("0")), "guess_labelled")
    train = labelled.where(~F.col("holdout"))
    folded = train.withColumn("_fold", F.pmod(F.xxhash64("id"), F.lit(FOLDS)).cast("int"))
    best, best_acc = CANDIDATE_FEATURES[0], -1.0
    for feats in CANDIDATE_FEATURES:
        acc = _cross_validated_accuracy(folded, feats)
        if acc > best_acc:
            best, best_acc = feats, acc
    has_layers = layers.select(*ELEMENT_VERSION_KEY).distinct()
    unlabelled = wide.join(has_layers, ELEMENT_VERSION_KEY, "left_anti").withColumn(
        "holdout", F.lit(False)).withColumn(LABEL, F.lit(None).cast("string"))
    holdout = labelled.where(F.col("holdout"))
    targets = unlabelled.unionByName(holdout.select(*unlabelled.columns))
    scored = _predict(train, targets, best)
    return scored.select(*ELEMENT_VERSION_KEY, "holdout", F.col(LABEL).alias("actual"), "predicted")
