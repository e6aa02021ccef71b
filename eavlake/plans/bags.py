"""Jobs over the element property bags and the element reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eavlake.operators import eav
from eavlake.operators.bags import bag_entries, bag_order, bag_rejects as _bag_rejects, include_names
from eavlake.operators.joins import join_few
from eavlake.operators.resolve import deal_slices, latest_by_key
from eavlake.plans.topics import ELEMENT_VERSION_KEY, VERSION_KEY, latest_version_rows
from eavlake.session import materialize
from eavlake.sources import tables

# Standard include list of the model reader: the names kept in element reports.
STANDARD_INCLUDE_LIST = "Reference,LoadBearing,FireRating,Name,category,level,eBKP"


def bags_to_eav(bags: DataFrame, include: str | list[str] | None = None, slices: int = 1) -> DataFrame:
    """Resolved element EAV rows of property bags, which fill ``slices`` slices of text: one row per key, highest bag wins."""
    rows = bag_entries(bags)
    names = include_names(include)
    if names:
        rows = rows.where(F.col("param_name").isin(names))
    value_cols = eav.VALUE_COLUMNS
    # By element, so that reports on elements need no further shuffle.
    return latest_by_key(deal_slices(rows, ELEMENT_VERSION_KEY, slices), eav.ELEMENT_KEY, bag_order(), value_cols)


def property_bags_to_eav(spark: SparkSession, data_dir: str, include: str | list[str] | None = None) -> DataFrame:
    """Typed element EAV rows of all property bags (include list empty: keep every name)."""
    return bags_to_eav(tables.property_bags(spark, data_dir), include, tables.slices_of(spark, data_dir, "property_bags"))


def include_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property-bag EAV rows restricted to the standard include list (exact names)."""
    return property_bags_to_eav(spark, data_dir, STANDARD_INCLUDE_LIST)


def bag_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag rows that yield no EAV rows: missing id, missing properties or a bad version time."""
    return _bag_rejects(tables.property_bags(spark, data_dir))


def approx_distinct_elements(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct element ids per project (HyperLogLog++, relative sd ``rsd``)."""
    bags = tables.property_bags(spark, data_dir).where(F.col("global_id").isNotNull() & (F.col("global_id") != ""))
    return bags.groupBy("project").agg(
        F.approx_count_distinct("global_id", rsd).cast("double").alias("approx_ids"),
        F.count(F.lit(1)).alias("rows"))


def element_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last version of each element id within its model file, and presence in the latest."""
    rows = property_bags_to_eav(spark, data_dir).select(*ELEMENT_VERSION_KEY).distinct()
    per_id = rows.groupBy("project", "filename", "id").agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("versions"))
    latest = rows.groupBy("project", "filename").agg(F.max("timestamp").alias("_latest"))
    return join_few(per_id, latest, ["project", "filename"], "id").select(
        "project", "filename", "id", "first_ts", "last_ts", "versions",
        (F.col("last_ts") == F.col("_latest")).alias("in_latest"))


def fire_rating_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load-bearing elements of the latest model versions that carry no 'FireRating' row."""
    rows = property_bags_to_eav(spark, data_dir)
    name = F.col("param_name")
    # Stored, since the latest versions are found in it first: otherwise all bags would be parsed twice.
    per_el = materialize(rows.groupBy(*ELEMENT_VERSION_KEY).agg(
        F.max((name == "LoadBearing") & F.coalesce(F.col("param_value_boolean"), F.lit(False))).alias("_lb"),
        F.max(name == "FireRating").alias("_fr"),
        F.max(F.when(name == "category", F.col("param_value_string"))).alias("category"),
        F.max(F.when(name == "level", F.col("param_value_string"))).alias("level")), "fire_ratings")
    return latest_version_rows(per_el).where(F.col("_lb") & ~F.col("_fr")).select(*ELEMENT_VERSION_KEY, "category", "level")


def version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements added, removed, changed and unchanged between consecutive versions of a file.

    An element's state is a digest of its sorted (name, type, values) rows. Each
    element state is emitted for its own version and, shifted, for the next version
    of the file; one aggregation per (file, version, id) then compares the two.
    """
    rows = property_bags_to_eav(spark, data_dir)
    cells = F.struct("param_name", "param_type", "param_value_string", "param_value_number",
                     "param_value_boolean", "param_value_date")
    # Stored, since it is read several times: otherwise all bags would be parsed again each time.
    states = materialize(rows.groupBy(*ELEMENT_VERSION_KEY).agg(
        F.sha2(F.to_json(F.sort_array(F.collect_list(cells))), 256).alias("_sig")), "element_states")
    versions = states.select(*VERSION_KEY).distinct()
    w = Window.partitionBy("project", "filename").orderBy("timestamp")
    versions = versions.select(*VERSION_KEY, F.lead("timestamp").over(w).alias("_next"),
                               F.lag("timestamp").over(w).alias("prev_ts"))
    cur = states.select("project", "filename", "timestamp", "id", F.col("_sig").alias("_cur"),
                        F.lit(None).cast("string").alias("_prev"))
    shifted = (join_few(states, versions.where(F.col("_next").isNotNull()), VERSION_KEY, "id")
               .select("project", "filename", F.col("_next").alias("timestamp"), "id",
                       F.lit(None).cast("string").alias("_cur"), F.col("_sig").alias("_prev")))
    per_id = cur.unionByName(shifted).groupBy(*ELEMENT_VERSION_KEY).agg(
        F.max("_cur").alias("_cur"), F.max("_prev").alias("_prev"))
    c, p = F.col("_cur"), F.col("_prev")
    counts = per_id.groupBy(*VERSION_KEY).agg(
        F.count(F.when(c.isNotNull() & p.isNull(), 1)).alias("added"),
        F.count(F.when(c.isNull() & p.isNotNull(), 1)).alias("removed"),
        F.count(F.when(c.isNotNull() & p.isNotNull() & (c != p), 1)).alias("changed"),
        F.count(F.when(c.isNotNull() & (c == p), 1)).alias("unchanged"))
    return counts.join(versions.where(F.col("prev_ts").isNotNull()).select(*VERSION_KEY, "prev_ts"), VERSION_KEY)\
        .select(*VERSION_KEY, "prev_ts", "added", "removed", "changed", "unchanged")
