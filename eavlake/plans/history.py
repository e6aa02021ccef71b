"""Jobs over time: what changed since a refresh, how long a value held, and footprints at month's end."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eavlake.functions.numbers import ELEMENT_SCALE, MATERIAL_SCALE
from eavlake.operators import eav
from eavlake.operators.joins import join_few
from eavlake.operators.messages import order_key
from eavlake.operators.resolve import deal_slices, latest_by_key
from eavlake.plans import topics
from eavlake.plans.bags import property_bags_to_eav
from eavlake.plans.topics import ELEMENT_VERSION_KEY, LAYER_KEY, LAYER_VALUES, VERSION_KEY
from eavlake.session import materialize
from eavlake.sources import tables

EXPORT_KEY = ["kind", *LAYER_KEY, "param_name"]
LAST_REFRESH = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


# ---------------------------------------------------------------- incremental refresh

def changes_since_refresh(spark: SparkSession, data_dir: str, since: dt.datetime = LAST_REFRESH) -> DataFrame:
    """Rows of the material and cost tables that are new or have other values than at the last refresh.

    The changes are written for others to fetch, and a copy of the tables as they stood then is brought up
    to date with them.
    """
    lca, cost = tables.lca_messages(spark, data_dir), tables.cost_messages(spark, data_dir)
    of_lca, of_cost = (tables.slices_of(spark, data_dir, name) for name in ("lca_messages", "cost_messages"))
    layers = deal_slices(topics.lca_layers(lca, dedupe=False), LAYER_KEY, of_lca)
    costs = deal_slices(topics.cost_items(cost, dedupe=False), ELEMENT_VERSION_KEY, of_cost)
    changes = materialize(changed_rows(layers, costs, since), "changes")
    known = F.col("kafka_ts") <= F.lit(since)
    copy = topics.material_kinds_export(topics.latest_layers(lca.where(known), of_lca), topics.latest_costs(cost.where(known), of_cost))
    materialize(with_changes(copy, changes, of_lca + of_cost), "refreshed_copy")
    return changes


def changed_rows(layers: DataFrame, costs: DataFrame, since: dt.datetime) -> DataFrame:
    """Current typed rows that were missing ('insert') or differed ('update') when only records up to ``since`` had arrived.

    Both states of an item come from one aggregation; only items that differ are unpivoted.
    """
    def changed(items: DataFrame, key: list[str], params: list[eav.Param], scale: int) -> DataFrame:
        names, order = [p.name for p in params], order_key()
        both = items.groupBy(*key).agg(
            F.max_by(F.struct(*names), order).alias("now"),
            F.max_by(F.struct(*names), F.when(F.col("kafka_ts") <= F.lit(since), order)).alias("before"))
        differs = lambda n: F.col("before").isNull() | ~F.col(f"now.{n}").eqNullSafe(F.col(f"before.{n}"))
        found = both.select(*key, F.when(F.col("before").isNull(), "insert").otherwise("update").alias("change"),
                            F.array_compact(F.array(*[F.when(differs(n), F.lit(n)) for n in names])).alias("_names"), "now.*")
        rows = eav.unpivot(found.where(F.size("_names") > 0), [*key, "change", "_names"], params, scale)
        return rows.where(F.array_contains("_names", F.col("param_name"))).withColumn(
            "param_value_number", F.col("param_value_number").cast(f"decimal(18,{MATERIAL_SCALE})"))

    materials = changed(layers, LAYER_KEY, eav.LCA_WIDE_PARAMS, MATERIAL_SCALE).withColumn("kind", F.lit("material"))
    elements = changed(costs, ELEMENT_VERSION_KEY, eav.COST_WIDE_PARAMS, ELEMENT_SCALE).withColumn("kind", F.lit("element"))
    return materials.unionByName(elements, allowMissingColumns=True).select("change", *EXPORT_KEY, *eav.VALUE_COLUMNS)


def with_changes(copy: DataFrame, changes: DataFrame, slices: int = 1) -> DataFrame:
    """A copy of the exported tables, brought up to date. ``slices``: of text that the tables came from.

    Neither side holds a key twice, so reducing rows before the shuffle would sort them all and save nothing.
    They are dealt out first instead, and a task merges about the rows of one slice.
    """
    rows = copy.withColumn("_new", F.lit(0)).unionByName(changes.drop("change").withColumn("_new", F.lit(1)))
    tasks = max(copy.sparkSession.sparkContext.defaultParallelism, slices)
    return latest_by_key(rows.repartition(tasks, *LAYER_KEY), EXPORT_KEY, F.col("_new"), eav.VALUE_COLUMNS)


# ---------------------------------------------------------------- periods of a value

def parameter_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which an element parameter kept its value over consecutive versions of its model file."""
    return value_periods(property_bags_to_eav(spark, data_dir))


def value_periods(rows: DataFrame) -> DataFrame:
    """One row per longest run of consecutive file versions that hold a parameter with the same value.

    ``valid_to`` is the file's next version, null while the value still holds. A version that lacks the
    parameter ends the run.
    """
    in_file = Window.partitionBy("project", "filename").orderBy("timestamp")
    versions = rows.select(*VERSION_KEY).distinct().select(
        *VERSION_KEY, F.row_number().over(in_file).alias("_no"), F.lead("timestamp").over(in_file).alias("_next"))
    key = ["project", "filename", "id", "param_name"]
    of_param = Window.partitionBy(*key).orderBy("_no")
    value = F.struct(*eav.VALUE_COLUMNS)
    goes_on = (F.lag("_no").over(of_param) == F.col("_no") - 1) & value.eqNullSafe(F.lag(value).over(of_param))
    runs = join_few(rows, versions, VERSION_KEY, "id").withColumn("_start", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
    runs = runs.withColumn("_run", F.sum("_start").over(of_param))
    return runs.groupBy(*key, "_run").agg(
        F.min("timestamp").alias("valid_from"), F.max_by("_next", "_no").alias("valid_to"), F.count(F.lit(1)).alias("versions"),
        F.first(value).alias("_value")).select(*key, "valid_from", "valid_to", "versions", "_value.*")


# ---------------------------------------------------------------- month's end

def utc_month(instant: Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(F.convert_timezone(F.current_timezone(), F.lit("UTC"), instant.cast("timestamp_ntz")), "month")


def footprint_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carbon and cost of each project at month's end, as known today and as reported then."""
    return month_ends(topics.lca_layers(tables.lca_messages(spark, data_dir), dedupe=False),
                      topics.cost_items(tables.cost_messages(spark, data_dir), dedupe=False))


def month_ends(layers: DataFrame, costs: DataFrame) -> DataFrame:
    """One row per project and month with a model version; every file counts with its newest version by then."""
    version_month = utc_month(F.col("timestamp"))
    # What was known at the end of a month: a result counts from the month of its arrival, or of its version if that is later.
    known_month = F.greatest(version_month, utc_month(F.col("kafka_ts")))
    steps = []
    for items, key, value in ((layers, LAYER_KEY, "gwp_absolute"), (costs, ELEMENT_VERSION_KEY, "cost")):
        name = {"gwp_absolute": "gwp", "cost": "cost"}[value]
        steps += [project_steps(items, key, value, version_month, name), project_steps(items, key, value, known_month, f"{name}_reported")]
    listed = layers.select("project", version_month.alias("month")).unionByName(
        costs.select("project", version_month.alias("month"))).distinct().withColumn("_listed", F.lit(True))
    months = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [*steps, listed])
    names = ["gwp", "gwp_reported", "cost", "cost_reported"]
    so_far = Window.partitionBy("project").orderBy("month")
    months = months.groupBy("project", "month").agg(
        F.max("_listed").alias("_listed"), F.sum("gwp_files").alias("files"),
        *[F.sum(c).alias(c) for n in names for c in (n, f"{n}_values")])
    total = lambda n, scale: F.when(F.sum(f"{n}_values").over(so_far) > 0, F.sum(n).over(so_far)).cast(f"decimal(38,{scale})").alias(n)
    return months.select("project", "month", "_listed", F.coalesce(F.sum("files").over(so_far), F.lit(0)).alias("files"),
                         total("gwp", 6), total("gwp_reported", 6), total("cost", 2), total("cost_reported", 2)).where("_listed").drop("_listed")


def project_steps(items: DataFrame, key: list[str], value: str, month: Column, name: str) -> DataFrame:
    """By how much each month changes a project's total ``name``, its number of values and of files.

    Sums over the months up to any month give the state at its end, so no month repeats the rows of those before it.
    """
    exact = "decimal(28,6)"
    last = items.withColumn("month", month).groupBy(*key, "month").agg(F.max_by(value, order_key()).alias("_value"))
    # Each step replaces what the same item, and later the same file, had before.
    state = lambda c: F.coalesce(F.col(c), F.lit(0)).cast(exact)
    step = lambda c, w: c - F.coalesce(F.lag(c).over(w), F.lit(0))
    of_item = Window.partitionBy(*key).orderBy("month")
    changes = last.select(*VERSION_KEY, "month", step(state("_value"), of_item).alias("_sum"),
                          step(F.col("_value").isNotNull().cast("bigint"), of_item).alias("_values"))
    changes = changes.groupBy(*VERSION_KEY, "month").agg(F.sum("_sum").alias("_sum"), F.sum("_values").alias("_values"))
    of_version = Window.partitionBy(*VERSION_KEY).orderBy("month")
    versions = changes.select("project", "filename", "month", F.struct(
        "timestamp", "month", F.sum("_sum").over(of_version).cast(exact).alias("sum"), F.sum("_values").over(of_version).alias("values")).alias("_state"))
    # The newest version known by a month is in force, with its latest state.
    of_file = Window.partitionBy("project", "filename").orderBy("month")
    files = versions.groupBy("project", "filename", "month").agg(F.max("_state").alias("_state")).select(
        "project", "filename", "month", F.max("_state").over(of_file).alias("_state"))
    return files.select("project", "filename", "month", "_state.sum", "_state.values").select(
        "project", "month", step(F.col("sum"), of_file).alias("_sum"), step(F.col("values"), of_file).alias("_values"),
        (F.row_number().over(of_file) == 1).cast("bigint").alias("_first")).groupBy("project", "month").agg(
        F.sum("_sum").alias(name), F.sum("_values").alias(f"{name}_values"), F.sum("_first").alias(f"{name}_files"))
