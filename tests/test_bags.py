from decimal import Decimal

from eavlake.operators.bags import bag_rejects
from eavlake.plans.bags import bags_to_eav

SCHEMA = "bag_id bigint, project string, filename string, timestamp string, express_id bigint, global_id string, " \
         "properties string"
TS = "2025-05-07T16:46:06Z"
# Made-up property bags for the tests.
BAG = ('{"category":"IfcWall","level":"L1","LoadBearing":true,"IsExternal":false,"Width":0,'
       '"Height":2.5,"Note":"","Tags":["x", "y"],"Obj":{"b": 1, "a": [2]},"Gone":null,"":"x"}')


def test_property_bag_typing_and_falsy_drop(spark):
    bags = spark.createDataFrame([(1, "p", "f", TS, 10, "gid", BAG)], SCHEMA)
    rows = {r.param_name: r for r in bags_to_eav(bags).collect()}
    assert set(rows) == {"category", "level", "LoadBearing", "Height", "Tags", "Obj"}
    assert rows["LoadBearing"].param_value_boolean is True and rows["LoadBearing"].param_type == "boolean"
    assert rows["Height"].param_value_number == Decimal("2.50") and rows["Height"].param_type == "number"
    assert rows["Tags"].param_value_string == '["x","y"]' and rows["Tags"].param_type == "string"
    assert rows["Obj"].param_value_string == '{"b":1,"a":[2]}'


def test_include_list_is_exact_and_untrimmed(spark):
    props = '{"FireRating":"REI60","fireRating":"x","eBKP":"C1","Name":"n"}'
    bags = spark.createDataFrame([(1, "p", "f", TS, 10, "gid", props)], SCHEMA)
    names = {r.param_name for r in bags_to_eav(bags, "FireRating, Name,eBKP").collect()}
    assert names == {"FireRating", "eBKP"}


def test_conflicts_go_to_highest_bag_and_copies_collapse(spark):
    rows = [(1, "p", "f", TS, 10, "gid", '{"a":"old"}'), (2, "p", "f", TS, 10, "gid", '{"a":"new","b":0}'),
            (2, "p", "f", TS, 10, "gid", '{"a":"new","b":0}'), (1, "p", "f", TS, 11, "gid", '{"b":"kept"}')]
    got = {(r.param_name): r.param_value_string for r in bags_to_eav(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"a": "new", "b": "kept"}


def test_bag_rejects_first_reason(spark):
    rows = [(1, "p", "f", TS, 1, None, "{}"), (1, "p", "f", TS, 2, "g", "{}"), (1, "p", "f", TS, 3, "g", "[1]"),
            (1, "p", "f", "2025-05-07", 4, "g", '{"a":1}'), (1, "p", "f", TS, 5, "g", '{"a":0}'),
            (1, "p", "f", TS, 6, "", None), (1, "p", "f", TS, 7, "g", "{bad")]
    got = {r.express_id: r.reason for r in bag_rejects(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: "missing global id", 2: "missing properties", 3: "missing properties",
                   4: "invalid timestamp", 6: "missing global id", 7: "missing properties"}


def test_line_breaks_and_text_after_the_object(spark):
    rows = [(1, "p", "f", TS, 1, "a", '{"Obj":{"b": [1,\n 2]},\n"n":1}\n'), (1, "p", "f", TS, 2, "b", '{"a":1} x'),
            (1, "p", "f", TS, 3, "c", '{"a":1},{"b":1}'), (1, "p", "f", TS, 4, "d", '{"a":[1]}],"x":[{}')]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = {(r.id, r.param_name): r.param_value_string for r in bags_to_eav(frame).collect()}
    assert got == {("a", "Obj"): '{"b":[1,2]}', ("a", "n"): None}
    assert {r.express_id: r.reason for r in bag_rejects(frame).collect()} == dict.fromkeys((2, 3, 4), "missing properties")
