"""Jobs that follow whole models: how far an upload has come, and why its carbon changed."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eavlake.functions.timestamps import key_instant
from eavlake.operators.blobs import update_log_rows
from eavlake.operators.joins import join_few
from eavlake.operators.stats import running_sums
from eavlake.plans import bags, ifc, storage, topics
from eavlake.plans.topics import ELEMENT_VERSION_KEY, VERSION_KEY
from eavlake.sources import tables

STATUS_COUNTS = ["registrations", "elements", "layers", "costs"]
MISSING = {"registrations": "blob", "elements": "elements", "layers": "lca", "costs": "cost"}


def upload_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each uploaded model has come, and the first thing that it still lacks."""
    return model_status(
        storage.ifc_file_manifest(spark, data_dir),
        {"registrations": update_log_rows(tables.upload_requests(spark, data_dir)),
         "elements": ifc.ifc_upload_elements_batch(spark, data_dir).select(*ELEMENT_VERSION_KEY).distinct(),
         "layers": topics.current_layers(spark, data_dir),
         "costs": topics.current_costs(spark, data_dir)})


def model_status(manifest: DataFrame, results: dict[str, DataFrame]) -> DataFrame:
    """One row per model file of the manifest, with the rows that each kind of result has for its version.

    Results are counted per version before anything is joined, so a very large model is one row there.
    """
    counts = [rows.groupBy(*VERSION_KEY).agg(F.count(F.lit(1)).alias(name)) for name, rows in results.items()]
    counts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts)
    counts = counts.groupBy(*VERSION_KEY).agg(*[F.sum(name).alias(name) for name in STATUS_COUNTS])
    details = ["project", "filename", "created_at", "reason"]
    files = manifest.groupBy("object_id").agg(F.count(F.lit(1)).alias("notices"), *[F.max(c).alias(c) for c in details])
    files = files.withColumn("timestamp", key_instant("created_at"))
    usable = files.withColumn("_version", F.when(F.col("reason").isNull(), F.col("timestamp")))
    joined = usable.join(counts.withColumnRenamed("timestamp", "_version"), ["project", "filename", "_version"], "left")
    missing = F.when(F.col("reason").isNotNull(), F.col("reason")).when(F.col("timestamp").isNull(), "invalid timestamp")
    for name in STATUS_COUNTS:
        joined = joined.withColumn(name, F.coalesce(name, F.lit(0)))
        missing = missing.when(F.col(name) == 0, MISSING[name])
    return joined.select("object_id", "notices", *VERSION_KEY, *STATUS_COUNTS, missing.alias("missing"))


def gwp_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each model's global-warming potential differs from that of the version before."""
    return split_gwp_changes(topics.materials_wide(spark, data_dir))


def split_gwp_changes(layers: DataFrame) -> DataFrame:
    """Per version after a file's first: its GWP, that of the version before, and the difference by cause.

    An element is new, gone, made of other materials (its layers and their names differ) or of other amounts.
    The causes add up to the difference exactly. Each element goes once to its own version and once to the
    next one, where the two meet by element, so no version is gathered into one task.
    """
    exact = "decimal(38,6)"
    elements = layers.groupBy(*ELEMENT_VERSION_KEY).agg(
        F.sum(F.coalesce("gwp_absolute", F.lit(0))).cast(exact).alias("gwp"),
        F.sort_array(F.collect_list(F.struct("sequence", "mat_kbob"))).alias("made_of"))
    in_file = Window.partitionBy("project", "filename").orderBy("timestamp")
    versions = layers.select(*VERSION_KEY).distinct().select(
        *VERSION_KEY, F.lag("timestamp").over(in_file).alias("prev_ts"), F.lead("timestamp").over(in_file).alias("next_ts"))
    placed = join_few(elements, versions, VERSION_KEY, "id")
    state, keep = F.struct("gwp", "made_of"), ["project", "filename", "id"]
    now = placed.where("prev_ts IS NOT NULL").select(*keep, "timestamp", "prev_ts", state.alias("now"))
    before = placed.where("next_ts IS NOT NULL").select(*keep, F.col("next_ts").alias("timestamp"), F.col("timestamp").alias("prev_ts"), state.alias("before"))
    pairs = now.unionByName(before, allowMissingColumns=True).groupBy(*VERSION_KEY, "prev_ts", "id").agg(
        F.max("now").alias("now"), F.max("before").alias("before"))
    gwp, gwp_prev = F.coalesce("now.gwp", F.lit(0)), F.coalesce("before.gwp", F.lit(0))
    cause = (F.when(F.col("before").isNull(), "added").when(F.col("now").isNull(), "removed")
             .when(F.col("now.made_of") != F.col("before.made_of"), "material").otherwise("amount"))
    sums = {"gwp_prev": gwp_prev, **{name: F.when(cause == name, gwp - gwp_prev).otherwise(0) for name in ("added", "removed", "material", "amount")}, "gwp": gwp}
    return pairs.groupBy(*VERSION_KEY, "prev_ts").agg(*[F.sum(value).cast(exact).alias(name) for name, value in sums.items()])


def gwp_hotspots(spark: SparkSession, data_dir: str, share: Decimal = Decimal("0.8")) -> DataFrame:
    """The largest elements of each file's latest version that together make up ``share`` of its GWP."""
    layers = topics.latest_version_rows(topics.materials_wide(spark, data_dir))
    rows = bags.property_bags_to_eav(spark, data_dir, ["category", "level"])
    text = lambda name: F.max(F.when(F.col("param_name") == name, F.col("param_value_string"))).alias(name)
    attributes = rows.groupBy(*ELEMENT_VERSION_KEY).agg(text("category"), text("level"))
    return largest_elements(layers, share).join(attributes, ELEMENT_VERSION_KEY, "left").select(
        *VERSION_KEY, "rank", "id", "category", "level", "gwp", "running", "total")


def largest_elements(layers: DataFrame, share: Decimal) -> DataFrame:
    """Elements by falling GWP, up to the one with which their sum reaches ``share`` of the version's total.

    Elements that store carbon, or have none, count neither as rows nor in the total.
    """
    elements = layers.groupBy(*ELEMENT_VERSION_KEY).agg(F.sum(F.coalesce("gwp_absolute", F.lit(0))).cast("decimal(28,6)").alias("gwp"))
    ranked = running_sums(elements.where("gwp > 0"), VERSION_KEY, [F.desc("gwp"), F.asc("id")], "gwp")
    exact = lambda c: F.col(c).cast("decimal(28,6)")
    hot = ranked.where(exact("running") - F.col("gwp") < F.lit(share) * exact("total"))
    return hot.select(*ELEMENT_VERSION_KEY, F.col("rank").cast("bigint"), *[F.col(c).cast("decimal(38,6)").alias(c) for c in ("gwp", "running", "total")])


def overlapping_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of model files whose latest versions share elements, whose carbon totals count twice."""
    return file_overlaps(topics.latest_version_rows(topics.materials_wide(spark, data_dir)))


def file_overlaps(layers: DataFrame) -> DataFrame:
    """One row per pair of files with common element ids: their number, share of the smaller file, and GWP in each.

    Ids that the same files hold are summed up before pairs are formed, so work grows with the kinds of overlap,
    not with the elements in them.
    """
    elements = layers.where(F.col("id") != "").groupBy(F.struct("project", "filename").alias("file"), "id").agg(F.sum("gwp_absolute").alias("gwp"))
    sizes = elements.groupBy("file").agg(F.count(F.lit(1)).alias("n"))
    held = elements.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("file", "gwp"))).alias("_held")).where(F.size("_held") > 1)
    alike = held.select(F.col("_held.file").alias("files"), F.inline("_held")).groupBy("files", "file").agg(
        F.count(F.lit(1)).alias("shared"), F.sum("gwp").alias("gwp"))
    pairs = alike.select("file", "shared", "gwp", F.explode("files").alias("other")).where("file != other")
    is_a = F.col("file") < F.col("other")
    pairs = pairs.groupBy(F.least("file", "other").alias("a"), F.greatest("file", "other").alias("b")).agg(
        F.sum(F.when(is_a, F.col("shared"))).alias("shared"),
        F.sum(F.when(is_a, F.col("gwp"))).cast("decimal(38,6)").alias("gwp_a"), F.sum(F.when(~is_a, F.col("gwp"))).cast("decimal(38,6)").alias("gwp_b"))
    for side in ("a", "b"):
        pairs = pairs.join(sizes.select(F.col("file").alias(side), F.col("n").alias(f"elements_{side}")), side)
    names = [F.col(f"{side}.{c}").alias(f"{c}_{side}") for side in ("a", "b") for c in ("project", "filename")]
    return pairs.select(*names, "elements_a", "elements_b", "shared",
                        (F.col("shared") / F.least("elements_a", "elements_b")).alias("overlap"), "gwp_a", "gwp_b")
