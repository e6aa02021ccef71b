"""Reports over a few hand-written records, with every expected value worked out by hand."""

import datetime as dt
import json
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from eavlake.plans import bags, elements, ifc, models, storage, topics

T1, T2 = "2025-01-01T00:00:00Z", "2025-02-01T00:00:00Z"
V1, V2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
TOPIC = "topic_partition int, msg_offset bigint, kafka_ts timestamp, msg_key string, payload string"
# A made-up model file: one wall on the ground floor with a property of its own and one of its type.
STEP = """DATA;
#1=IFCPROJECT('p',$,'Proj',$);
#2=IFCBUILDINGSTOREY('s',$,'EG',$,$,$,$,$,.ELEMENT.,0.);
#3=IFCRELAGGREGATES('r',$,$,$,#1,(#2));
#4=IFCWALL('e1',$,'Wall',$,$);
#5=IFCRELCONTAINEDINSPATIALSTRUCTURE('c',$,$,$,(#4),#2);
#6=IFCPROPERTYSINGLEVALUE('Width',$,IFCREAL(2.5),$);
#7=IFCPROPERTYSET('g',$,'Own',$,(#6));
#8=IFCRELDEFINESBYPROPERTIES('d',$,$,$,(#4),#7);
#9=IFCPROPERTYSINGLEVALUE('FireRating',$,IFCLABEL('REI60'),$);
#10=IFCPROPERTYSET('h',$,'Typed',$,(#9));
#11=IFCWALLTYPE('t',$,'Typ',$,$,(#10));
#12=IFCRELDEFINESBYTYPE('b',$,$,$,(#4),#11);
ENDSEC;"""


def message(filename, when, items):
    return json.dumps({"project": "P", "filename": filename, "timestamp": when, "data": items})


def layer(name, sequence, material, gwp):
    return {"id": name, "sequence": sequence, "mat_kbob": material, "gwp_absolute": gwp, "penr_absolute": 1, "ubp_absolute": 2}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    day = lambda n: dt.datetime(2025, 1, 1, 12) + dt.timedelta(days=n)

    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))

    first = message("a.ifc", T1, [layer("e1", 0, "Beton", 10), layer("e1", 1, "Stahl", 5), layer("e2", 0, "Holz", 2)])
    save("lca_messages", [
        (0, 1, day(0), "P", first), (0, 2, day(3), "P", first),  # sent again three days later
        (0, 3, day(31), "P", message("a.ifc", T2, [layer("e1", 0, "Beton", 12), layer("e1", 1, "Stahl", 5), layer("e3", 0, "Holz", 4)])),
        (0, 4, day(0), "P", message("b.ifc", T1, [layer("e9", 0, "Holz", 3)])),
        (0, 5, day(31), "P", message("b.ifc", T2, [layer("e9", 0, "Stahl", 7), layer("e8", 0, "Holz", 1e13)])),
        (0, 6, day(0), "P", "{"), (0, 7, day(0), "P", None)], TOPIC)
    save("cost_messages", [
        (0, 1, day(0), "P", message("a.ifc", T1, [{"id": "e1", "cost": 100, "cost_unit": 10}, {"id": "e2", "cost": 50, "cost_unit": 5}])),
        (0, 2, day(31), "P", message("a.ifc", T2, [{"id": "e1", "cost": 110, "cost_unit": 11}, {"id": "e4", "cost": 7, "cost_unit": 1}])),
        (0, 3, day(0), "P", message("", T1, []))], TOPIC)
    wall, slab = {"category": "IfcWall", "level": "EG", "LoadBearing": True}, {"category": "IfcSlab", "level": "OG"}
    save("property_bags", [
        (1, "P", "a.ifc", T1, 1, "e1", json.dumps(wall | {"FireRating": "REI60"})), (1, "P", "a.ifc", T1, 2, "e2", json.dumps(slab)),
        (2, "P", "a.ifc", T2, 1, "e1", json.dumps(wall)), (2, "P", "a.ifc", T2, 3, "e3", json.dumps(slab | {"Reference": 7}))],
        "bag_id bigint, project string, filename string, timestamp string, express_id bigint, global_id string, properties string")
    row = {"project": "P", "filename": "a.ifc", "timestamp": T1, "id": "e1"}
    save("eav_posts", [
        (1, day(1), "elements", json.dumps([row | {"param_name": "cost", "param_value_string": "free", "param_type": "string"}])),
        (2, day(1), "materials", json.dumps([row | {"sequence": 7, "param_name": "mat_kbob", "param_value_string": "Glas", "param_type": "string"}]))],
        "post_id bigint, received_at timestamp, route string, body string")
    save("upload_requests", [
        (1, day(1), "", "P/a.gz", "a.ifc", "P", T1, 10), (2, day(2), "", "P/a.gz", "a.ifc", "P", T1, 10),
        (3, day(31), "c", "Q/a.gz", "a.ifc", "P", T2, 10), (4, day(1), "", "", "a.ifc", "P", T1, 10), (5, day(1), "", "x.gz", "", "P", T1, 10)],
        "request_id bigint, received_at timestamp, container string, file_id string, file_name string, project_name string, timestamp string, size_bytes bigint")
    objects = {"o1": ("a.ifc", T1), "o2": ("a.ifc", "01.02.2025"), "o3": ("c.ifc", T1), "o4": ("a.ifc", T2), "o5": ("a.ifc", None), "o6": ("b.ifc", T1)}
    save("stored_objects", [(f"{o}.ifc", "m", 1, day(0), "P", name, when) for o, (name, when) in objects.items()],
         "object_id string, bucket string, size_bytes bigint, last_modified timestamp, meta_project string, meta_filename string, meta_created_at string")
    save("ifc_notices", [(0, i, day(0), "P", f"http://store:1/m/{o}.ifc") for i, o in enumerate(["o1", "o1", "o2", "o3", "o4", "o5", "gone"])], TOPIC)
    save("ifc_lines", [("o1.ifc", i, line) for i, line in enumerate(STEP.split("\n"), 1)], "object_id string, line_no bigint, line string")
    return folder


def values(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_layers_and_costs(spark, tables):
    assert values(topics.multi_material_elements(spark, tables).where("filename = 'a.ifc'"), "timestamp", "id", "layers", "max_sequence", "materials") == [
        (V1, "e1", 2, 1, 2), (V1, "e2", 1, 0, 1), (V2, "e1", 2, 1, 2), (V2, "e3", 1, 0, 1)]
    assert values(topics.gwp_by_material(spark, tables), "mat_kbob", "layers", "gwp_absolute") == [("Beton", 1, D(12)), ("Holz", 2, D(4)), ("Stahl", 2, D(12))]
    assert values(topics.materials_as_of(spark, tables, dt.datetime(2025, 1, 20, tzinfo=dt.timezone.utc)), "timestamp").count((V1,)) == 4 * 7
    assert values(elements.cost_by_level(spark, tables), "timestamp", "level", "elements", "cost", "cost_unit_avg") == [
        (V1, "EG", 1, D(100), 10.0), (V1, "OG", 1, D(50), 5.0), (V2, "EG", 1, D(110), 11.0), (V2, None, 1, D(7), 1.0)]
    assert values(elements.category_counts(spark, tables), "timestamp", "category", "level", "elements", "load_bearing") == [
        (V1, "IfcSlab", "OG", 1, 0), (V1, "IfcWall", "EG", 1, 1), (V2, "IfcSlab", "OG", 1, 0), (V2, "IfcWall", "EG", 1, 1)]
    both = elements.cost_gwp_by_element(spark, tables).where("filename = 'a.ifc'")
    assert values(both, "timestamp", "id", "layers", "gwp_absolute", "cost", "gwp_per_cost") == [
        (V1, "e1", 2, D(15), D(100), 0.15), (V1, "e2", 1, D(2), D(50), 0.04), (V2, "e1", 2, D(17), D(110), 17 / 110),
        (V2, "e3", 1, D(4), None, None), (V2, "e4", 0, None, D(7), None)]
    complete = storage.layer_completeness(spark, tables)
    assert values(complete.where("NOT complete"), "id", "sequence", "params") == [("e1", 7, ["mat_kbob"])]
    assert complete.where("complete").count() == 3 + 3 + 1 + 2


def test_causes_of_a_change(spark, tables):
    causes = ["gwp_prev", "added", "removed", "material", "amount", "gwp"]
    changes = models.gwp_change_causes(spark, tables)
    assert values(changes, "filename", "timestamp", "prev_ts", *causes) == [
        ("a.ifc", V2, V1, D(17), D(4), D(-2), D(0), D(2), D(21)), ("b.ifc", V2, V1, D(3), D(0), D(0), D(4), D(0), D(7))]


def test_topic_checks(spark, tables):
    assert values(topics.message_rejects(spark, tables), "source", "msg_offset", "payload", "reason") == [
        ("cost", 3, message("", T1, []), "missing filename field"), ("lca", 6, "{", "parse error")]
    assert values(topics.resent_records(spark, tables), "source", "filename", "records", "resent") == [
        ("cost", "a.ifc", 2, 0), ("lca", "a.ifc", 3, 1), ("lca", "b.ifc", 2, 0)]
    assert values(topics.late_records(spark, tables), "source", "msg_offset", "lag_seconds") == [("lca", 2, 3 * 86400 + 43200)]
    assert (dt.date(2025, 1, 4), 1, 302400.0, 302400.0) in values(topics.delivery_lag_quantiles(spark, tables), "day", "records", "p50", "max_lag")
    assert values(topics.oversized_numbers(spark, tables), "source", "msg_offset", "id", "param_name") == [("lca", 5, "e8", "gwp_absolute")]
    narrowed = topics.number_narrowing(spark, tables).where("msg_offset = 5")
    assert values(narrowed, "sent", "dec6", "dec2") == [(1e13, None, D(int(9999999827968))), (7.0, D(7), D(7))]


def test_element_tables(spark, tables):
    current = {(r.timestamp, r.id, r.param_name): r for r in storage.elements_current(spark, tables).collect()}
    assert len(current) == 8 + 4 + 2 + 3 + 3  # costs and properties; the post replaces a cost
    assert current[V1, "e1", "cost"].param_value_string == "free" and current[V1, "e1", "cost"].param_value_number is None
    assert values(storage.elements_union(spark, tables).groupBy("producer").count(), "producer", "count") == [("cost", 8), ("ifc", 12)]
    catalog = values(storage.parameter_catalog(spark, tables), "producer", "param_name", "param_type", "rows", "files")
    assert ("ifc", "category", "string", 4, 1) in catalog and ("lca", "mat_kbob", "string", 9, 2) in catalog
    assert ("post_elements", "cost", "string", 1, 1) in catalog and ("cost", "cost", "number", 4, 1) in catalog
    assert storage.param_type_conflicts(spark, tables).count() == 0
    assert storage.json_debug_export(spark, tables).count() == 12 and storage.json_debug_export(spark, tables, debug=False).count() == 0
    assert values(storage.rfc3339_keys(spark, tables), "ts_text", "valid", "key_ts") == [("01.02.2025", False, None), (T1, True, V1), (T2, True, V2)]


def test_report_and_its_way_back(spark, tables):
    report = elements.model_report(spark, tables).where("filename = 'a.ifc'")
    assert values(report, "row_kind", "timestamp", "id", "category", "cost", "mat_kbob", "gwp_absolute") == sorted([
        ("element", V1, "e1", "IfcWall", D(100), None, None), ("element", V1, "e2", "IfcSlab", D(50), None, None),
        ("element", V2, "e1", "IfcWall", D(110), None, None), ("element", V2, "e3", "IfcSlab", None, None, None),
        ("element", V2, "e4", None, D(7), None, None),
        ("material", V1, "e1", "IfcWall", D(100), "Beton", D(10)), ("material", V1, "e1", "IfcWall", D(100), "Stahl", D(5)),
        ("material", V1, "e2", "IfcSlab", D(50), "Holz", D(2)), ("material", V2, "e1", "IfcWall", D(110), "Beton", D(12)),
        ("material", V2, "e1", "IfcWall", D(110), "Stahl", D(5)), ("material", V2, "e3", "IfcSlab", None, "Holz", D(4))], key=str)
    wide, key = elements.elements_wide(spark, tables), topics.ELEMENT_VERSION_KEY
    cell = F.coalesce("param_value_string", F.col("param_value_number").cast("string"), F.col("param_value_boolean").cast("string"))
    back = elements.wide_table_to_eav(spark, tables).groupBy(*key).pivot("param_name").agg(F.first(cell))
    names = [c for c in back.columns if c not in key]
    texts = wide.select(*key, *[F.col(c).cast("string").alias(c) for c in names])
    assert set(wide.columns) - set(back.columns) == {c for c in wide.columns if wide.where(F.col(c).isNotNull()).count() == 0}
    assert back.exceptAll(texts).count() == 0 and texts.exceptAll(back).count() == 0


def test_upload_status_names_what_is_missing_first(spark, tables):
    assert values(models.upload_status(spark, tables), "object_id", "notices", "registrations", "elements", "layers", "costs", "missing") == [
        ("gone.ifc", 1, 0, 0, 0, 0, "object not found"), ("o1.ifc", 2, 2, 1, 3, 2, None), ("o2.ifc", 1, 0, 0, 0, 0, "invalid timestamp"),
        ("o3.ifc", 1, 0, 0, 0, 0, "blob"), ("o4.ifc", 1, 1, 0, 3, 2, "elements"), ("o5.ifc", 1, 0, 0, 0, 0, "missing metadata")]


def test_each_missing_result_has_its_name(spark):
    manifest = spark.createDataFrame([("x", "P", "f", T1, None)], "object_id string, project string, filename string, created_at string, reason string")
    rows = spark.createDataFrame([("P", "f", V1)], "project string, filename string, timestamp timestamp")
    for present, missing in enumerate(["blob", "elements", "lca", "cost", None]):
        found = models.model_status(manifest, {name: rows if i < present else rows.where("false") for i, name in enumerate(models.STATUS_COUNTS)})
        assert found.first().missing == missing


def test_update_log_keeps_what_earlier_runs_wrote(spark, tables, tmp_path):
    log = storage.update_log_append(spark, tables, dt.datetime(2025, 1, 3, tzinfo=dt.timezone.utc))
    assert values(log, "request_id", "appended") == [(1, False), (2, True), (3, True)]
    assert log.drop("appended").exceptAll(storage.blob_registration_log(spark, tables)).count() == 0
    requests = spark.read.parquet(os.path.join(tables, "upload_requests.parquet"))
    for part in (requests.where("false"), requests.where("request_id != 2"), requests, requests):  # an empty first run, and one run twice
        storage.append_to_update_log(part, str(tmp_path))
    assert values(spark.read.parquet(str(tmp_path / "log")), "request_id", "update_id") == [(1, 1), (2, 2), (3, 3)]
    assert values(spark.read.parquet(str(tmp_path / "rejects")), "request_id", "reason") == [(4, "fileID is required"), (5, "fileName is required")]


def test_blobs_are_fetched_by_container_and_whole_id(spark, tables):
    requests = spark.read.parquet(os.path.join(tables, "upload_requests.parquet")).withColumn("content", F.encode(F.col("request_id").cast("string"), "UTF-8"))
    found = {(r.container, r.blob_id): r for r in storage.blob_fetch(requests).collect()}
    usual = "ifc-fragment-files"
    assert {k: (r.status, r.content and bytes(r.content)) for k, r in found.items()} == {
        (usual, "P/a.gz"): (200, b"2"), ("c", "Q/a.gz"): (200, b"3"), (usual, ""): (400, None), (usual, "x.gz"): (500, None)}
    assert found["c", "Q/a.gz"].headers == {"X-Metadata-projectName": "P", "X-Metadata-fileName": "a.ifc", "X-Metadata-timestamp": T2}
    assert found[usual, ""].headers is None


def test_load_bearing_walls_without_fire_rating(spark, tables):
    assert values(bags.fire_rating_audit(spark, tables), "timestamp", "id") == [(V2, "e1")]
