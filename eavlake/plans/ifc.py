"""Jobs over stored IFC model files: entity scan, elements, properties, levels, uploads."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eavlake.functions.numbers import ELEMENT_SCALE, to_decimal
from eavlake.functions.timestamps import key_instant
from eavlake.operators import ifc
from eavlake.operators.blobs import update_log_rows
from eavlake.operators.joins import join_few
from eavlake.operators.resolve import latest_by_key
from eavlake.plans.storage import notice_manifest
from eavlake.plans.topics import ELEMENT_VERSION_KEY, VERSION_KEY, current_costs, current_layers
from eavlake.session import checkpoint_root, materialize as stage
from eavlake.sources import tables


class Model:
    """Lazily built model tables of a set of stored files (shared by the IFC jobs)."""

    def __init__(self, lines: DataFrame):
        self.lines = lines

    # Tables that several others read are written once to the shared checkpoint folder.
    @cached_property
    def entities(self) -> DataFrame:
        return stage(ifc.ifc_entities(self.lines), "ifc_entities")

    @cached_property
    def values(self) -> DataFrame:
        return stage(ifc.property_values(self.entities), "ifc_values")

    @cached_property
    def elements(self) -> DataFrame:
        return stage(ifc.elements(self.entities), "ifc_elements")

    @cached_property
    def levels(self) -> DataFrame:
        return ifc.storey_levels(self.entities, self.elements)

    @cached_property
    def type_props(self) -> DataFrame:
        return ifc.type_properties(self.entities, self.elements, self.values)

    @cached_property
    def instance_props(self) -> DataFrame:
        return ifc.instance_properties(self.entities, self.elements, self.values)

    def resolved(self) -> DataFrame:
        return ifc.resolved_properties(self.elements, self.levels, self.type_props, self.instance_props)


def _model(spark: SparkSession, data_dir: str) -> Model:
    checkpoint_root(spark)
    return Model(tables.ifc_lines(spark, data_dir))


def ifc_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per entity instance of every stored model, with its top-level argument texts."""
    return _model(spark, data_dir).entities


def ifc_property_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed value text of each single, enumerated, bounded and list property instance."""
    return _model(spark, data_dir).values


def ifc_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements that get property rows (spatial and assembly classes excluded)."""
    return _model(spark, data_dir).elements


def ifc_storey_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storey level of each registered element."""
    return _model(spark, data_dir).levels


def ifc_type_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property values elements inherit from their type objects."""
    return _model(spark, data_dir).type_props


def ifc_instance_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property values attached directly to element instances."""
    return _model(spark, data_dir).instance_props


def ifc_resolved_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final property set per element after type and instance overrides, falsy values dropped."""
    return _model(spark, data_dir).resolved()


def model_element_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct element GlobalIds per stored model that carry property-set relations."""
    return ifc.model_element_ids(_model(spark, data_dir).entities)


def ifc_property_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property names per property-set name and origin, to choose an include list."""
    m = _model(spark, data_dir)
    rows = (m.type_props.select(F.lit("type").alias("origin"), "object_id", "element_id", "set_name", "name",
                                "value_type")
            .unionByName(m.instance_props.select(F.lit("instance").alias("origin"), "object_id", "element_id",
                                                 "set_name", "name", "value_type")))
    return rows.groupBy("origin", "set_name", "name").agg(
        F.count_distinct("object_id").alias("models"),
        F.count_distinct("object_id", "element_id").alias("elements"),
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_set("value_type")).alias("types"))


def property_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each property of a stored model reaches its element's final property set, and if not, why."""
    m = _model(spark, data_dir)
    return ifc.property_trace(m.entities, m.values)


def storey_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatial decomposition of every stored model from its project down, with depth and name path."""
    return spatial_tree(_model(spark, data_dir).entities)


def spatial_tree(ents: DataFrame) -> DataFrame:
    """Spatial decomposition from each project down, with depth and name path.

    Breadth-first over aggregation edges, one join per level; a node keeps its
    first (shortest) path, ties going to the smaller parent id, so cycles end.
    Each level is cut from the lineage of the previous ones.
    """
    name = F.coalesce(ifc.step_string(F.get("args", F.lit(2))), F.lit(""))
    nodes = ents.select("object_id", "express_id", "entity", name.alias("_name"))
    edges = ifc._rel_members(ents, "IFCRELAGGREGATES", 5, 4).select(
        "object_id", F.col("target_id").alias("_parent"), F.col("element_id").alias("express_id"))
    level = nodes.where(F.col("entity") == "IFCPROJECT").select(
        "object_id", "express_id", "entity", F.lit(0).alias("depth"), F.col("_name").alias("path"))
    result = level
    depth = 0
    while True:
        depth += 1
        children = (level.select("object_id", F.col("express_id").alias("_parent"), F.col("path").alias("_ppath"))
                    .join(edges, ["object_id", "_parent"])
                    .join(result.select("object_id", "express_id"), ["object_id", "express_id"], "left_anti"))
        first = children.groupBy("object_id", "express_id").agg(
            F.min_by("_ppath", "_parent").alias("_ppath"))
        level = (first.join(nodes, ["object_id", "express_id"])
                 .select("object_id", "express_id", "entity", F.lit(depth).alias("depth"),
                         F.concat_ws(" / ", "_ppath", "_name").alias("path")))
        level = stage(level, "storey_level")
        if level.isEmpty():
            break
        result = result.unionByName(level)
    return result.select("object_id", "express_id", "entity", F.col("depth").cast("int"), "path")


def spatial_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carbon and cost of every site, building and storey of the stored models, each with all that lies below it."""
    ents = _model(spark, data_dir).entities
    objects = tables.stored_objects(spark, data_dir).select(
        "object_id", F.col("meta_project").alias("project"), F.col("meta_filename").alias("filename"), key_instant("meta_created_at").alias("timestamp"))
    return footprint_of_nodes(ents, objects.where("project != '' AND filename != '' AND timestamp IS NOT NULL"),
                              current_layers(spark, data_dir), current_costs(spark, data_dir))


def footprint_of_nodes(ents: DataFrame, versions: DataFrame, layers: DataFrame, costs: DataFrame) -> DataFrame:
    """Elements with results, GWP and cost per spatial node of the models in ``versions`` (object_id and version key)."""
    nodes = stage(spatial_tree(ents).join(versions, "object_id"), "spatial_nodes")
    results = layers.select(*ELEMENT_VERSION_KEY, "gwp_absolute").unionByName(
        costs.select(*ELEMENT_VERSION_KEY, "cost"), allowMissingColumns=True)
    results = results.groupBy(*ELEMENT_VERSION_KEY).agg(F.sum("gwp_absolute").alias("gwp"), F.sum("cost").alias("cost"))
    members = join_few(ifc.spatial_members(ents, nodes), versions, ["object_id"], "id")
    sums = members.join(results, ELEMENT_VERSION_KEY).groupBy("object_id", "express_id").agg(
        F.count(F.lit(1)).alias("elements"), F.sum("gwp").cast("decimal(38,6)").alias("gwp"), F.sum("cost").cast("decimal(38,2)").alias("cost"))
    return nodes.join(sums, ["object_id", "express_id"], "left").select(
        "object_id", "express_id", *VERSION_KEY, "entity", "path", F.coalesce("elements", F.lit(0)).alias("elements"), "gwp", "cost")


def _resolved_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    m = notice_manifest(tables.ifc_notices(spark, data_dir), tables.stored_objects(spark, data_dir))
    ok = m.where(F.col("reason").isNull()).select("object_id", "project", "filename", "created_at").distinct()
    return ok.select("object_id", "project", "filename", key_instant("created_at").alias("timestamp")).where(
        F.col("timestamp").isNotNull())


def gate_on_blobs(resolved: DataFrame, files: DataFrame, update_log: DataFrame) -> DataFrame:
    """Element property rows of files whose geometry blob is registered for the same version.

    ``files``: object_id, project, filename, timestamp of resolved upload notices.
    If two stored files give one key, the larger object_id wins.
    """
    rows = resolved.join(files, "object_id")
    gated = rows.join(update_log.select("project", "filename", "timestamp").distinct(),
                      ["project", "filename", "timestamp"], "left_semi")
    keyed = gated.select("project", "filename", "timestamp", F.col("global_id").alias("id"), "param_name",
                         "value", "value_type", "object_id")
    return latest_by_key(keyed, ["project", "filename", "timestamp", "id", "param_name"], F.col("object_id"),
                         ["value", "value_type"])


def blob_gated_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element property rows of uploaded models kept only when the model's blob was registered."""
    checkpoint_root(spark)
    files = _resolved_notices(spark, data_dir)
    lines = tables.ifc_lines(spark, data_dir).join(files.select("object_id").distinct(), "object_id", "left_semi")
    return gate_on_blobs(Model(lines).resolved(), files, update_log_rows(tables.upload_requests(spark, data_dir)))


def typed_element_rows(gated: DataFrame, extra: list[str] | tuple = ()) -> DataFrame:
    """Blob-gated property rows typed as element EAV rows (``extra`` columns passed through)."""
    t, v = F.col("value_type"), F.col("value")
    return gated.select(
        "project", "filename", "timestamp", "id", "param_name",
        F.when(t == "string", v).alias("param_value_string"),
        F.when(t == "number", to_decimal(v.try_cast("double"), ELEMENT_SCALE)).alias("param_value_number"),
        F.when(t == "boolean", v == "true").alias("param_value_boolean"),
        F.lit(None).cast("timestamp").alias("param_value_date"),
        t.alias("param_type"), *extra)


def ifc_upload_elements_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element EAV rows of every resolvable, blob-gated upload (batch form of the notice stream)."""
    return typed_element_rows(blob_gated_elements(spark, data_dir))
