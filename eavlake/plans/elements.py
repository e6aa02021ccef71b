"""Wide element reports: elements_wide and the dashboards built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eavlake.functions.timestamps import key_instant

from eavlake.operators import eav
from eavlake.operators.bags import bag_entries, include_names
from eavlake.operators.sheet import ELEMENT_WIDE_COLUMNS, element_sheet
from eavlake.plans import topics
from eavlake.plans.bags import STANDARD_INCLUDE_LIST, property_bags_to_eav
from eavlake.plans.topics import ELEMENT_VERSION_KEY, VERSION_KEY, latest_version_rows
from eavlake.operators.stats import exact_median
from eavlake.session import materialize
from eavlake.sources import tables


def _sheet(spark: SparkSession, data_dir: str, all_bag_rows: bool = False) -> DataFrame:
    include = include_names(STANDARD_INCLUDE_LIST)
    bag_rows = bag_entries(tables.property_bags(spark, data_dir))
    if not all_bag_rows:
        bag_rows = bag_rows.where(F.col("param_name").isin(include))
    cost_rows = topics.cost_items(tables.cost_messages(spark, data_dir), dedupe=False)
    return element_sheet(bag_rows, cost_rows, include, tables.slices_of(spark, data_dir, "property_bags", "cost_messages"))


def elements_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element version with category, level, names, fire rating, load bearing and cost."""
    sheet = _sheet(spark, data_dir)
    return sheet.where(F.col("_in_include") | F.col("_in_cost")).select(*ELEMENT_WIDE_COLUMNS)


def wide_table_to_eav(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide element report loaded back as typed EAV rows, by the types of its own columns."""
    return eav.unpivot_table(elements_wide(spark, data_dir), ELEMENT_VERSION_KEY)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element counts per category and level of each model version (elements from the model reader)."""
    sheet = _sheet(spark, data_dir, all_bag_rows=True)
    rows = sheet.where((F.col("_in_include") | F.col("_in_cost")) & F.col("_in_bags"))
    return rows.groupBy(*VERSION_KEY, "category", "level").agg(
        F.count(F.lit(1)).alias("elements"),
        F.count(F.when(F.col("LoadBearing"), 1)).alias("load_bearing"))


def cost_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per storey level of every model version."""
    rows = elements_wide(spark, data_dir).where(F.col("cost").isNotNull())
    return rows.groupBy(*VERSION_KEY, "level").agg(
        F.count(F.lit(1)).alias("elements"),
        F.sum("cost").cast("decimal(38,2)").alias("cost"),
        F.avg(F.col("cost_unit").cast("double")).alias("cost_unit_avg"))


def cost_outliers(spark: SparkSession, data_dir: str, threshold: float = 3.5, min_group: int = 5) -> DataFrame:
    """Element costs far from their category's median within a model version (robust z-score).

    score = 0.6745 * (cost - median) / MAD. Medians are exact (mean of the two middle
    values for even counts) and computed by a distributed sort, so a category group
    of a very large model is never gathered into one task.
    """
    rows = materialize(elements_wide(spark, data_dir).where(
        F.col("cost").isNotNull() & F.col("category").isNotNull()), "outlier_rows")
    group = VERSION_KEY + ["category"]
    med = exact_median(rows.withColumn("_c", F.col("cost").cast("double")), group, "_c", "_m").where(
        F.col("n") >= min_group).drop("n")
    dev = rows.join(med, group).withColumn("_dev", F.abs(F.col("cost").cast("double") - F.col("_m")))
    mad = exact_median(dev, group, "_dev", "_mad").drop("n")
    scored = dev.join(mad, group).where(F.col("_mad") > 0).withColumn(
        "score", F.lit(0.6745) * (F.col("cost").cast("double") - F.col("_m")) / F.col("_mad"))
    return scored.where(F.abs("score") > threshold).select(*ELEMENT_VERSION_KEY, "category", "cost", "score")


def gwp_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """GWP per project and element category over the latest version of each model file."""
    layers = latest_version_rows(topics.current_layers(spark, data_dir))
    cats = elements_wide(spark, data_dir).select(*ELEMENT_VERSION_KEY, "category")
    joined = layers.join(cats, ELEMENT_VERSION_KEY, "left")
    return joined.groupBy("project", "category").agg(
        F.count_distinct("filename", "id").alias("elements"),
        F.count(F.lit(1)).alias("layers"),
        F.sum("gwp_absolute").cast("decimal(38,6)").alias("gwp_absolute"))


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Material layer rows carrying their element's attributes, appended to element rows.

    Element rows and layer rows are unioned and a window over the element version
    hands every layer the attributes of its element row, so the element report is
    computed once and joined without a second pass. A window group is one element
    with its few layers, however large the model.
    """
    wide = elements_wide(spark, data_dir)
    layers = topics.current_layers(spark, data_dir)
    attrs = [c for c in ELEMENT_WIDE_COLUMNS if c not in ELEMENT_VERSION_KEY]
    rows = (wide.withColumn("row_kind", F.lit("element"))
            .unionByName(layers.withColumn("row_kind", F.lit("material")), allowMissingColumns=True))
    is_element = F.col("row_kind") == "element"
    owner = F.first(F.when(is_element, F.struct(*attrs)), ignorenulls=True).over(
        Window.partitionBy(*ELEMENT_VERSION_KEY))
    with_owner = rows.withColumn("_owner", owner)
    filled = [F.when(is_element, F.col(c)).otherwise(F.col("_owner")[c]).alias(c) for c in attrs]
    cols = ["row_kind"] + ELEMENT_VERSION_KEY + filled + ["sequence"] + topics.LAYER_VALUES
    return with_owner.select(*cols)


def cost_gwp_by_element(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost next to total embodied carbon per element version (full outer match on the id)."""
    layers = topics.current_layers(spark, data_dir)
    gwp = layers.groupBy(*ELEMENT_VERSION_KEY).agg(
        F.count(F.lit(1)).alias("layers"), F.sum("gwp_absolute").cast("decimal(38,6)").alias("gwp_absolute"))
    costs = topics.current_costs(spark, data_dir)
    joined = gwp.join(costs, ELEMENT_VERSION_KEY, "full")
    cost = F.col("cost")
    return joined.select(
        *ELEMENT_VERSION_KEY, F.coalesce("layers", F.lit(0)).cast("bigint").alias("layers"), "gwp_absolute",
        "cost", "cost_unit",
        F.when(cost.isNotNull() & (cost != 0), F.col("gwp_absolute").cast("double") / cost.cast("double"))
        .alias("gwp_per_cost"))


def id_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version: model ids with and without LCA and cost results, and unknown result ids."""
    bags = tables.property_bags(spark, data_dir)
    gid, ts = F.col("global_id"), key_instant("timestamp")
    model = bags.where(gid.isNotNull() & (gid != "") & ts.isNotNull()).select(
        "project", "filename", ts.alias("timestamp"), gid.alias("id"),
        F.lit(1).alias("_m"), F.lit(0).alias("_l"), F.lit(0).alias("_c"))
    lca = topics.current_layers(spark, data_dir).select(
        *ELEMENT_VERSION_KEY, F.lit(0).alias("_m"), F.lit(1).alias("_l"), F.lit(0).alias("_c"))
    cost = topics.current_costs(spark, data_dir).select(
        *ELEMENT_VERSION_KEY, F.lit(0).alias("_m"), F.lit(0).alias("_l"), F.lit(1).alias("_c"))
    ids = model.unionByName(lca).unionByName(cost).groupBy(*ELEMENT_VERSION_KEY).agg(
        F.max("_m").alias("m"), F.max("_l").alias("l"), F.max("_c").alias("c"))
    m, lc, c = F.col("m") == 1, F.col("l") == 1, F.col("c") == 1
    return ids.groupBy(*VERSION_KEY).agg(
        F.count(F.when(m, 1)).alias("model_ids"),
        F.count(F.when(m & ~lc, 1)).alias("model_without_lca"),
        F.count(F.when(m & ~c, 1)).alias("model_without_cost"),
        F.count(F.when(lc & ~m, 1)).alias("lca_unknown"),
        F.count(F.when(c & ~m, 1)).alias("cost_unknown"))


def project_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per project: files, versions, elements, layers and latest carbon and cost totals.

    Each input is first reduced to one row per model version (partial aggregates
    before the shuffle); the per-project step then works on that small table.
    """
    bags = property_bags_to_eav(spark, data_dir)
    layers = topics.current_layers(spark, data_dir)
    costs = topics.current_costs(spark, data_dir)
    null_dec6 = F.lit(None).cast("decimal(38,6)")
    null_dec2 = F.lit(None).cast("decimal(38,2)")
    v_bags = bags.select(*ELEMENT_VERSION_KEY).distinct().groupBy(*VERSION_KEY).agg(
        F.count(F.lit(1)).alias("_elements")).select(
        F.lit("ifc").alias("_src"), *VERSION_KEY, "_elements", F.lit(0).cast("bigint").alias("_layers"),
        null_dec6.alias("_gwp"), null_dec2.alias("_cost"))
    v_layers = layers.groupBy(*VERSION_KEY).agg(
        F.count(F.lit(1)).alias("_layers"), F.sum("gwp_absolute").cast("decimal(38,6)").alias("_gwp")).select(
        F.lit("lca").alias("_src"), *VERSION_KEY, F.lit(0).cast("bigint").alias("_elements"), "_layers",
        "_gwp", null_dec2.alias("_cost"))
    v_costs = costs.groupBy(*VERSION_KEY).agg(F.sum("cost").cast("decimal(38,2)").alias("_cost")).select(
        F.lit("cost").alias("_src"), *VERSION_KEY, F.lit(0).cast("bigint").alias("_elements"),
        F.lit(0).cast("bigint").alias("_layers"), null_dec6.alias("_gwp"), "_cost")
    versions = v_bags.unionByName(v_layers).unionByName(v_costs)
    latest = F.max("timestamp").over(Window.partitionBy("_src", "project", "filename"))
    versions = versions.withColumn("_is_latest", F.col("timestamp") == latest)
    return versions.groupBy("project").agg(
        F.count_distinct("filename").alias("files"),
        F.count_distinct("filename", "timestamp").alias("versions"),
        F.sum("_elements").cast("bigint").alias("elements"),
        F.sum("_layers").cast("bigint").alias("layers"),
        F.sum(F.when(F.col("_is_latest"), F.col("_gwp"))).cast("decimal(38,6)").alias("gwp_latest"),
        F.sum(F.when(F.col("_is_latest"), F.col("_cost"))).cast("decimal(38,2)").alias("cost_latest"))


def element_attribute_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Material layer rows with every property of their element as a name -> text map.

    The wide report carries a fixed list of element columns; this one keeps all of
    them without a dynamic pivot: each element's resolved property rows become one
    map (bounded by the element's own properties), joined to its layers on the
    element version key. Values are the stored text, number or boolean as text.
    """
    props = property_bags_to_eav(spark, data_dir)
    value = F.coalesce(F.col("param_value_string"), F.col("param_value_number").cast("string"),
                       F.col("param_value_boolean").cast("string"))
    attrs = props.groupBy(*ELEMENT_VERSION_KEY).agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("param_name", value.alias("v"))))).alias(
            "attributes"))
    layers = topics.current_layers(spark, data_dir)
    return layers.join(attrs, ELEMENT_VERSION_KEY, "left").select(
        *ELEMENT_VERSION_KEY, "sequence", *topics.LAYER_VALUES, "attributes")
