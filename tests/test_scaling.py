import os

from pyspark.sql import functions as F

from eavlake.operators import ifc, resolve
from eavlake.operators.bags import bag_entries
from eavlake.operators.posts import ELEMENTS, post_rows
from eavlake.plans import bags, elements, guess, history, storage, topics
from eavlake.plans.ifc import Model
from eavlake.plans.storage import elements_table
from eavlake.sources import tables


def test_large_texts_are_spread_over_more_tasks_than_cores(spark, monkeypatch):
    texts = spark.range(4000).select("id", F.repeat(F.lit("x"), 100).alias("text")).coalesce(1)
    monkeypatch.setattr(tables, "SLICE_BYTES", 5000)
    spread = tables.spread(texts)
    assert spread.rdd.getNumPartitions() == 80 and spread.count() == 4000
    assert tables.text_slices(texts.where("false")) == 1


def test_duplicates_in_a_record_are_found_without_moving_payloads(spark, sf_small, capsys):
    topics.in_batch_duplicates(spark, sf_small).explain()
    assert "first(payload" not in capsys.readouterr().out


def test_a_large_table_is_read_in_tasks_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(resolve, "TASK_ROWS", 100)
    table = elements_table(spark, str(tmp_path / "elements")).create()
    order = F.struct(F.lit(None).cast("timestamp").alias("t"), F.col("id").alias("a"), F.lit(0).cast("long").alias("b"), F.lit(0).cast("long").alias("c"))
    rows = spark.range(4000).select(
        F.lit("p").alias("project"), F.lit("a.ifc").alias("filename"), F.lit(None).cast("timestamp").alias("timestamp"), F.lit("n").alias("param_name"),
        F.col("id").cast("string").alias("param_value_string"), F.lit(None).cast("decimal(18,2)").alias("param_value_number"),
        F.lit(None).cast("boolean").alias("param_value_boolean"), F.lit(None).cast("timestamp").alias("param_value_date"),
        F.lit("string").alias("param_type"), order.alias("_order"), (F.col("id") % 2000).cast("string").alias("id"))
    table.upsert(rows, resolved=True)
    current = table.current()
    assert current.rdd.getNumPartitions() == 40
    assert current.count() == 2000 and current.where("param_value_string < 2000").isEmpty()


def test_the_type_of_a_property_value_is_found_once(spark, sf_small, capsys):
    bag_entries(tables.property_bags(spark, sf_small)).explain()
    assert capsys.readouterr().out.lower().count("schemaofvariant(") == 1


def test_parameters_are_counted_without_a_copy_of_each_row_per_count(spark, monkeypatch, capsys):
    names = [("P", "a"), ("P", "a"), ("P", "b"), ("Q", "a"), (None, "a"), ("P", None), (None, None)]
    rows = spark.createDataFrame([(*n, "x", "string") for n in names], "project string, filename string, param_name string, param_type string")
    monkeypatch.setattr(storage, "_eav_inputs", lambda *_: {"ifc": rows, "cost": rows.where("false")})
    found = storage.parameter_catalog(spark, "")
    # A missing name is no project or file of its own, but its rows count.
    assert [tuple(r) for r in found.collect()] == [("ifc", "x", "string", 7, 2, 3)]
    found.explain()
    assert "Expand" not in capsys.readouterr().out


def test_versions_are_compared_without_parsing_bags_again(spark, sf_small):
    assert not [f for f in bags.version_diff(spark, sf_small).inputFiles() if "property_bags" in f]


def test_materials_are_proposed_without_parsing_the_topic_again(spark, sf_small):
    assert not [f for f in guess.material_guess(spark, sf_small).inputFiles() if "lca_messages" in f]


def test_posted_bodies_are_parsed_where_they_were_spread_to(spark, sf_small, capsys):
    post_rows(tables.eav_posts(spark, sf_small).repartition(8), ELEMENTS).explain()
    above, below = capsys.readouterr().out.rsplit("Exchange", 1)
    assert "from_json" in above and "from_json" not in below


def test_categories_are_looked_up_for_elements_alone(spark, sf_small, capsys):
    ifc.elements(Model(tables.ifc_lines(spark, sf_small)).entities).explain()
    above, below = capsys.readouterr().out.split("Join [", 1)
    assert "element_at" in above and "element_at" not in below


def cut_small(monkeypatch, spark, data_dir, *names):
    """Make slices so small that the tables fill more of them than the session has shuffle partitions."""
    monkeypatch.setattr(tables, "SLICE_BYTES", 1)
    monkeypatch.setattr(tables, "SLICE_BYTES", tables.slices_of(spark, data_dir, *names) // 12)
    slices = tables.slices_of(spark, data_dir, *names)
    assert slices > int(spark.conf.get("spark.sql.shuffle.partitions"))
    return slices


def assert_same_rows(found, want):
    assert found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty() and not want.isEmpty()


def test_element_reports_are_resolved_in_a_task_per_slice(spark, sf_small, monkeypatch):
    want = elements.wide_table_to_eav(spark, sf_small)
    slices = cut_small(monkeypatch, spark, sf_small, "property_bags", "cost_messages")
    found = elements.wide_table_to_eav(spark, sf_small)
    assert found.rdd.getNumPartitions() == slices
    assert_same_rows(found, want)


def test_fire_ratings_are_checked_without_parsing_bags_again(spark, sf_small, monkeypatch):
    want = bags.fire_rating_audit(spark, sf_small)
    cut_small(monkeypatch, spark, sf_small, "property_bags")
    found = bags.fire_rating_audit(spark, sf_small)
    assert not [f for f in found.inputFiles() if "property_bags" in f]
    assert_same_rows(found, want)


def test_elements_are_counted_from_a_sheet_with_a_task_per_slice(spark, sf_small, monkeypatch, capsys):
    want = elements.category_counts(spark, sf_small)
    slices = cut_small(monkeypatch, spark, sf_small, "property_bags", "cost_messages")
    found = elements.category_counts(spark, sf_small)
    found.explain()
    assert f", {slices}), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert_same_rows(found, want)


def test_posted_rows_are_resolved_in_a_task_per_slice(spark, sf_small, monkeypatch):
    want = storage.posts_current(tables.eav_posts(spark, sf_small), ELEMENTS)
    slices = cut_small(monkeypatch, spark, sf_small, "eav_posts")
    found = storage.posts_current(tables.eav_posts(spark, sf_small), ELEMENTS, slices)
    assert found.rdd.getNumPartitions() == slices
    assert_same_rows(found, want)


def test_property_bags_are_resolved_in_a_task_per_slice(spark, sf_small, monkeypatch):
    want = bags.include_filter(spark, sf_small)
    slices = cut_small(monkeypatch, spark, sf_small, "property_bags")
    found = bags.include_filter(spark, sf_small)
    assert found.rdd.getNumPartitions() == slices
    assert_same_rows(found, want)


def test_changes_are_found_in_a_task_per_slice(spark, sf_small, monkeypatch):
    want = history.changes_since_refresh(spark, sf_small)
    slices = cut_small(monkeypatch, spark, sf_small, "lca_messages")
    assert topics.current_layers(spark, sf_small).rdd.getNumPartitions() == slices
    assert_same_rows(history.changes_since_refresh(spark, sf_small), want)


def test_costs_are_resolved_in_a_task_per_slice(spark, sf_small, monkeypatch):
    want = storage.elements_union(spark, sf_small)
    slices = cut_small(monkeypatch, spark, sf_small, "cost_messages")
    assert topics.costs_last_wins(spark, sf_small).rdd.getNumPartitions() == slices
    assert_same_rows(storage.elements_union(spark, sf_small), want)
