"""Jobs of the storage side: posted EAV bodies, blob registrations, update log, notices."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eavlake.functions.text import last_path_segment, swap_ifc_extension
from eavlake.functions.timestamps import format_rfc3339_micros, is_rfc3339, key_instant
from eavlake.operators import eav
from eavlake.operators.bags import bag_entries
from eavlake.operators.blob_store import BlobStore
from eavlake.operators.blobs import (accepted_requests, blob_catalogue as _blob_catalogue, container_or_default, metadata_headers,
                                     request_rejects, update_log_rows)
from eavlake.operators.folders import write_folders
from eavlake.operators.joins import join_few
from eavlake.operators.posts import (ELEMENTS, MATERIALS, judge_posts, post_order, post_rejects, post_rows,
                                     post_validation)
from eavlake.operators.resolve import deal_slices, latest_by_key
from eavlake.operators.upsert import EavTable, order_struct
from eavlake.plans import topics
from eavlake.plans.bags import property_bags_to_eav
from eavlake.plans.topics import LAYER_KEY, VERSION_KEY
from eavlake.session import materialize, new_workspace
from eavlake.sources import tables

ELEMENT_SCHEMA = T.StructType([
    T.StructField("project", T.StringType()), T.StructField("filename", T.StringType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("id", T.StringType()),
    T.StructField("param_name", T.StringType()), T.StructField("param_value_string", T.StringType()),
    T.StructField("param_value_number", T.DecimalType(18, 2)), T.StructField("param_value_boolean", T.BooleanType()),
    T.StructField("param_value_date", T.TimestampType()), T.StructField("param_type", T.StringType())])
MATERIAL_SCHEMA = T.StructType(ELEMENT_SCHEMA.fields[:4] + [T.StructField("sequence", T.IntegerType())]
                               + ELEMENT_SCHEMA.fields[4:6] + [T.StructField("param_value_number", T.DecimalType(18, 6))]
                               + ELEMENT_SCHEMA.fields[7:])


def elements_table(spark: SparkSession, root: str) -> EavTable:
    """Persistent element EAV table (key: project, filename, timestamp, id, param_name)."""
    return EavTable(spark, root, eav.ELEMENT_KEY, eav.VALUE_COLUMNS, ELEMENT_SCHEMA)


def materials_table(spark: SparkSession, root: str) -> EavTable:
    """Persistent material EAV table (key adds the layer sequence)."""
    return EavTable(spark, root, eav.MATERIAL_KEY, eav.VALUE_COLUMNS, MATERIAL_SCHEMA)


# ---------------------------------------------------------------- posted EAV bodies

def eav_post_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per posted body: rows carried, keys repeated in the body, reject reason."""
    return post_validation(tables.eav_posts(spark, data_dir))


def _posts_upsert(spark: SparkSession, data_dir: str, route: str) -> DataFrame:
    posts = tables.eav_posts(spark, data_dir)
    make = materials_table if route == MATERIALS else elements_table
    table = make(spark, new_workspace(spark, f"{route}_posts")).create()
    # Bodies are parsed and judged once; the quarantine and the upsert both read the result.
    judged = judge_posts(posts, route).persist()
    try:
        table.quarantine(post_rejects(judged, route, judged=True))
        rows = post_rows(judged, route, judged=True).withColumn(
            "_order", order_struct("received_at", "post_id", "row_pos", F.lit(0)))
        table.upsert(rows)
    finally:
        judged.unpersist()
    return table.current()


def element_posts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted element bodies applied to a persistent element table by keyed upsert."""
    return _posts_upsert(spark, data_dir, ELEMENTS)


def material_posts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted material bodies applied to a persistent material table (six-column key)."""
    return _posts_upsert(spark, data_dir, MATERIALS)


def posts_current(posts: DataFrame, route: str, slices: int = 1) -> DataFrame:
    """Current table of one route's accepted bodies, resolved without a persistent write."""
    key = eav.MATERIAL_KEY if route == MATERIALS else eav.ELEMENT_KEY
    return latest_by_key(deal_slices(post_rows(posts, route), key, slices), key, post_order(), eav.VALUE_COLUMNS)


# ---------------------------------------------------------------- blobs and update log

def append_to_update_log(requests: DataFrame, root: str) -> None:
    """Append accepted registrations to the update log below ``root`` and the others to its quarantine.

    Requests that the log or the quarantine already holds are left out, so running an append again adds
    nothing. A row's update_id is its request id: new rows never change those of earlier runs.
    """
    for rows, name in ((update_log_rows(requests), "log"), (request_rejects(requests), "rejects")):
        folder, key = os.path.join(root, name), "request_id"
        # An empty append makes the folder, so that the first run is like any other.
        rows.where("false").write.mode("append").parquet(folder)
        held = requests.sparkSession.read.schema(rows.schema).parquet(folder).select(key)
        rows.join(held, key, "left_anti").select(*rows.columns).write.mode("append").parquet(folder)


def blob_registration_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one update-log row per accepted registration; quarantine the rest."""
    root = new_workspace(spark, "update_log")
    append_to_update_log(tables.upload_requests(spark, data_dir), root)
    return spark.read.parquet(os.path.join(root, "log"))


def update_log_append(spark: SparkSession, data_dir: str, since: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """An update log filled by one run and carried on by the next, which appends what was received from ``since`` on.

    ``appended`` marks the rows of the second run.
    """
    requests, root = tables.upload_requests(spark, data_dir), new_workspace(spark, "update_log")
    later = F.col("received_at") >= F.lit(since)
    append_to_update_log(requests.where(~later), root)
    before = materialize(spark.read.parquet(os.path.join(root, "log")).select("request_id"), "update_log")
    append_to_update_log(requests.where(later), root)
    log = spark.read.parquet(os.path.join(root, "log"))
    return log.join(before.withColumn("_before", F.lit(True)), "request_id", "left").select(
        *log.columns, F.col("_before").isNull().alias("appended"))


def blob_request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration requests failing the ordered required-field check or the timestamp check."""
    return request_rejects(tables.upload_requests(spark, data_dir))


def blob_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored blobs per container and blob id with their fetch headers and upload count."""
    return _blob_catalogue(tables.upload_requests(spark, data_dir))


def blob_fetch(requests: DataFrame) -> DataFrame:
    """Store the blobs of accepted registrations, then fetch every blob that any request names.

    ``requests``: registration requests with the ``content`` that came with each.
    """
    spark = requests.sparkSession
    store = BlobStore(spark, new_workspace(spark, "blob_store"))
    named = requests.withColumn("container", container_or_default()).withColumn("blob_id", F.col("file_id"))
    store.put(accepted_requests(named).withColumnRenamed("received_at", "stored_at").withColumn(
        "headers", metadata_headers(F.col("project_name"), F.col("file_name"), F.col("timestamp"))))
    return store.fetch(named)


def latest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest registered model version per project and file with its blob id."""
    log = update_log_rows(tables.upload_requests(spark, data_dir))
    return log.groupBy("project", "filename").agg(
        F.max_by(F.struct("timestamp", "model_blob_id", "model_blob_storage_container"),
                 F.struct("timestamp", "request_id")).alias("_l"),
        F.count_distinct("timestamp").alias("versions")).select(
        "project", "filename", F.col("_l.timestamp").alias("timestamp"),
        F.col("_l.model_blob_id").alias("model_blob_id"),
        F.col("_l.model_blob_storage_container").alias("model_blob_storage_container"), "versions")


def updates_per_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update-log rows per model upload; retried registrations count above one."""
    log = update_log_rows(tables.upload_requests(spark, data_dir))
    return log.groupBy(*VERSION_KEY).agg(F.count(F.lit(1)).alias("n"),
                                         F.count_distinct("model_blob_id").alias("blob_ids"))


def eav_with_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current material rows with the blob registered for the same model version.

    The log is first reduced to one row per version, that of the latest request.
    """
    log = update_log_rows(tables.upload_requests(spark, data_dir))
    per_version = latest_by_key(log, VERSION_KEY, F.col("request_id"),
                                ["model_blob_id", "model_blob_storage_container"])
    mats = topics.materials_last_wins(spark, data_dir)
    return join_few(mats, per_version, VERSION_KEY, "id")


# ---------------------------------------------------------------- upload notices

def notice_manifest(notices: DataFrame, objects: DataFrame) -> DataFrame:
    """Resolve notices to stored objects and metadata; reason marks what is missing."""
    n = notices.where(F.col("payload").isNotNull() & (F.col("payload") != "")).select(
        "topic_partition", "msg_offset", "kafka_ts", last_path_segment("payload").alias("object_id"))
    o = objects.select("object_id", F.lit(True).alias("_found"), F.col("meta_project").alias("project"),
                       F.col("meta_filename").alias("filename"), F.col("meta_created_at").alias("created_at"))
    j = n.join(o, "object_id", "left")
    blank = lambda c: F.coalesce(F.col(c), F.lit("")) == ""
    reason = (F.when(F.col("_found").isNull(), F.lit("object not found"))
              .when(blank("project") | blank("filename") | blank("created_at"), F.lit("missing metadata")))
    return j.select("topic_partition", "msg_offset", "kafka_ts", "object_id", "project", "filename", "created_at",
                    swap_ifc_extension("object_id").alias("fragment_id"), reason.alias("reason"))


def ifc_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct upload notice resolved to its stored file and metadata, or a reason."""
    m = notice_manifest(tables.ifc_notices(spark, data_dir), tables.stored_objects(spark, data_dir))
    return m.dropDuplicates(["topic_partition", "msg_offset"]).drop("kafka_ts")


# ---------------------------------------------------------------- catalogues and checks

def rfc3339_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct version-time texts checked against strict RFC3339, with their 100 ms key."""
    texts = (tables.property_bags(spark, data_dir).select(F.col("timestamp").alias("ts_text"))
             .unionByName(tables.upload_requests(spark, data_dir).select(F.col("timestamp").alias("ts_text")))
             .unionByName(tables.stored_objects(spark, data_dir).select(F.col("meta_created_at").alias("ts_text")))
             .where(F.col("ts_text").isNotNull()).distinct())
    return texts.select("ts_text", is_rfc3339("ts_text").alias("valid"), key_instant("ts_text").alias("key_ts"))


def key_spelling_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project and file names that differ only by case or trailing spaces."""
    lca = topics.lca_envelopes(spark, data_dir).where(F.col("reason").isNull())
    cost = topics.cost_envelopes(spark, data_dir).where(F.col("reason").isNull())
    bags = tables.property_bags(spark, data_dir)
    req = tables.upload_requests(spark, data_dir).select(F.col("project_name").alias("project"),
                                                         F.col("file_name").alias("filename"))
    names = None
    for df in (lca.select("project", "filename"), cost.select("project", "filename"),
               bags.select("project", "filename"), req):
        part = df.select(F.inline(F.array(F.struct(F.lit("project").alias("field"), F.col("project").alias("name")),
                                          F.struct(F.lit("filename").alias("field"), F.col("filename").alias("name")))))
        names = part if names is None else names.unionByName(part)
    names = names.where(F.col("name").isNotNull())
    per_spelling = names.groupBy("field", "name").agg(F.count(F.lit(1)).alias("_rows"))
    folded = per_spelling.withColumn("folded", F.lower(F.rtrim("name")))
    return (folded.groupBy("field", "folded")
            .agg(F.sort_array(F.collect_list("name")).alias("spellings"), F.sum("_rows").alias("rows"))
            .where(F.size("spellings") >= 2))


def _eav_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    posts, slices = tables.eav_posts(spark, data_dir), tables.slices_of(spark, data_dir, "eav_posts")
    return {
        "lca": topics.materials_last_wins(spark, data_dir),
        "cost": topics.costs_last_wins(spark, data_dir),
        "ifc": property_bags_to_eav(spark, data_dir),
        "post_elements": posts_current(posts, ELEMENTS, slices),
        "post_materials": posts_current(posts, MATERIALS, slices),
    }


def parameter_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameter names per producer and type, with row, project and file spread."""
    parts = [df.select(F.lit(p).alias("producer"), "project", "filename", "param_name", "param_type")
             for p, df in _eav_inputs(spark, data_dir).items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    # Counted per file first: each distinct count over all rows would go through a copy of every row.
    key = ["producer", "param_name", "param_type"]
    per_file = rows.groupBy(*key, "project", "filename").agg(F.count(F.lit(1)).alias("rows"))
    return per_file.groupBy(*key).agg(F.sum("rows").alias("rows"), F.count_distinct("project").alias("projects"),
                                      F.expr("count(project, filename)").alias("files"))


def param_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameters stored under more than one type within a project."""
    inputs = _eav_inputs(spark, data_dir)
    rows = None
    for p in ("ifc", "post_elements", "post_materials"):
        part = inputs[p].select("project", "param_name", "param_type")
        rows = part if rows is None else rows.unionByName(part)
    return (rows.groupBy("project", "param_name")
            .agg(F.sort_array(F.collect_set("param_type")).alias("types"), F.count(F.lit(1)).alias("rows"))
            .where(F.size("types") >= 2))


def elements_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """One element EAV log from cost messages and property bags, tagged by producer, unresolved."""
    cost = topics.costs_last_wins(spark, data_dir).withColumn("producer", F.lit("cost"))
    ifc = property_bags_to_eav(spark, data_dir).withColumn("producer", F.lit("ifc"))
    return cost.unionByName(ifc).select("producer", *eav.ELEMENT_COLUMNS)


def elements_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current element table fed by the cost topic, posted element bodies and property bags.

    The three producers share one arrival order: broker time for cost records,
    receive time for posted bodies, and the model version time for property bags
    (the model reader emits a version's bags when the model is uploaded). Ties at
    one instant go to the producer's own order.
    """
    costs = topics.cost_items(tables.cost_messages(spark, data_dir), dedupe=False)
    cost_rows = eav.unpivot(costs.withColumn("_order", order_struct("kafka_ts", "topic_partition", "msg_offset",
                                                                    "item_pos")),
                            ["project", "filename", "timestamp", "id", "_order"], eav.COST_WIDE_PARAMS, 2)
    posts = post_rows(tables.eav_posts(spark, data_dir), ELEMENTS).withColumn(
        "_order", order_struct("received_at", "post_id", "row_pos", F.lit(0)))
    bags = bag_entries(tables.property_bags(spark, data_dir)).withColumn(
        "_order", order_struct("timestamp", "bag_id", "express_id", "entry_pos"))
    cols = eav.ELEMENT_COLUMNS + ["_order"]
    rows = cost_rows.select(*cols).unionByName(posts.select(*cols)).unionByName(bags.select(*cols))
    slices = tables.slices_of(spark, data_dir, "cost_messages", "eav_posts", "property_bags")
    return latest_by_key(deal_slices(rows, eav.ELEMENT_KEY, slices), eav.ELEMENT_KEY, F.col("_order"), eav.VALUE_COLUMNS)


def layer_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per material layer: its parameter names and the expected LCA names it lacks."""
    mats = topics.materials_last_wins(spark, data_dir).select(*LAYER_KEY, "param_name")
    posted = posts_current(tables.eav_posts(spark, data_dir), MATERIALS, tables.slices_of(spark, data_dir, "eav_posts")).select(*LAYER_KEY, "param_name")
    expected = F.array(*[F.lit(n) for n in sorted(topics.LAYER_VALUES)])
    per_layer = mats.unionByName(posted).groupBy(*LAYER_KEY).agg(
        F.sort_array(F.collect_set("param_name")).alias("params"))
    missing = F.sort_array(F.array_except(expected, F.col("params")))
    return per_layer.select(*LAYER_KEY, "params", missing.alias("missing"), (F.size(missing) == 0).alias("complete"))


def json_debug_export(spark: SparkSession, data_dir: str, debug: bool = True) -> DataFrame:
    """Development dump of property EAV rows as JSON files per project and file, behind a flag."""
    rows = property_bags_to_eav(spark, data_dir)
    if not debug:
        return rows.where(F.lit(False))
    rows = materialize(rows, "json_debug_rows")  # resolved once, for the dump and the result
    out = rows.withColumns({c: format_rfc3339_micros(c) for c in ("timestamp", "param_value_date")})
    write_folders(out, new_workspace(spark, "json_debug"), "json", ignoreNullFields="true")
    return rows


# ---------------------------------------------------------------- expected results as DuckDB SQL, used by the tests

# Key instant of an RFC3339 text in DuckDB: strict pattern, parse, round half-up to 100 ms.
_DUCK_KEY_TS = ("CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}"
                "(\\.\\d{{1,9}})?(Z|[+-]\\d{{2}}:\\d{{2}})') THEN make_timestamp(((epoch_us(TRY_CAST({t} AS TIMESTAMPTZ))"
                " + 50000) // 100000) * 100000) END")

BLOB_REQUEST_REJECTS_SQL = f"""
SELECT request_id,
       CASE WHEN coalesce(file_id, '') = '' THEN 'fileID is required'
            WHEN coalesce(file_name, '') = '' THEN 'fileName is required'
            WHEN coalesce(project_name, '') = '' THEN 'projectName is required'
            WHEN coalesce(timestamp, '') = '' THEN 'timestamp is required'
            WHEN {_DUCK_KEY_TS.format(t='timestamp')} IS NULL THEN 'invalid timestamp' END AS reason
FROM upload_requests
WHERE reason IS NOT NULL
"""

BLOB_REGISTRATION_LOG_SQL = f"""
SELECT request_id AS update_id, request_id, project_name AS project, file_name AS filename,
       {_DUCK_KEY_TS.format(t='timestamp')} AS timestamp, '' AS model_blob_storage_url,
       CASE WHEN coalesce(container, '') = '' THEN 'ifc-fragment-files' ELSE container END
           AS model_blob_storage_container,
       file_id AS model_blob_id
FROM upload_requests
WHERE request_id NOT IN (SELECT request_id FROM ({BLOB_REQUEST_REJECTS_SQL}))
"""

UPDATES_PER_UPLOAD_SQL = f"""
SELECT project, filename, timestamp, count(*) AS n, count(DISTINCT model_blob_id) AS blob_ids
FROM ({BLOB_REGISTRATION_LOG_SQL})
GROUP BY project, filename, timestamp
"""

LATEST_MODELS_SQL = f"""
SELECT project, filename, max(timestamp) AS timestamp,
       arg_max(model_blob_id, (timestamp, request_id)) AS model_blob_id,
       arg_max(model_blob_storage_container, (timestamp, request_id)) AS model_blob_storage_container,
       count(DISTINCT timestamp) AS versions
FROM ({BLOB_REGISTRATION_LOG_SQL})
GROUP BY project, filename
"""

IFC_FILE_MANIFEST_SQL = """
WITH n AS (
  SELECT DISTINCT topic_partition, msg_offset, regexp_extract(payload, '[^/]*$') AS object_id
  FROM ifc_notices WHERE payload IS NOT NULL AND payload <> ''
)
SELECT n.topic_partition, n.msg_offset, n.object_id, o.meta_project AS project, o.meta_filename AS filename,
       o.meta_created_at AS created_at, regexp_replace(n.object_id, '^(.*?)\\.ifc', '\\1.gz') AS fragment_id,
       CASE WHEN o.object_id IS NULL THEN 'object not found'
            WHEN coalesce(o.meta_project, '') = '' OR coalesce(o.meta_filename, '') = ''
                 OR coalesce(o.meta_created_at, '') = '' THEN 'missing metadata' END AS reason
FROM n LEFT JOIN stored_objects o ON o.object_id = n.object_id
"""
