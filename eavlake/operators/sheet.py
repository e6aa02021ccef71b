"""Element sheet: per-key resolution and pivot to wide in one aggregation.

The wide element report takes string parameters from property bags and cost
parameters from the cost topic. Rather than resolving each EAV table by key and
then pivoting (two shuffles), both producers' unresolved rows are unioned and a
single ``groupBy(element version)`` computes, per reported parameter,
``max_by(value, when(param_name = p, order))``: the latest row of that parameter
wins, and a parameter held in another value column than the one reported gives
null, exactly as pivoting the resolved table would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavlake.operators.bags import bag_order
from eavlake.operators.resolve import deal_slices

ELEMENT_VERSION_KEY = ["project", "filename", "timestamp", "id"]
# Reported element parameters and the value column each is read from.
REPORT_STRING_PARAMS = ["category", "level", "Name", "Reference", "eBKP", "FireRating"]
REPORT_BOOLEAN_PARAMS = ["LoadBearing"]
REPORT_COST_PARAMS = ["cost", "cost_unit"]
ELEMENT_WIDE_COLUMNS = ELEMENT_VERSION_KEY + REPORT_STRING_PARAMS + REPORT_BOOLEAN_PARAMS + REPORT_COST_PARAMS


def element_sheet(bag_rows: DataFrame, cost_rows: DataFrame, include: list[str], slices: int = 1) -> DataFrame:
    """Wide element rows plus presence flags.

    ``bag_rows``: output of ``bag_entries`` (unresolved). ``cost_rows``: typed cost
    items with arrival order columns. ``slices``: of text that both were parsed from. Flags: ``_in_bags`` (any bag row),
    ``_in_include`` (a bag row whose name is in ``include``), ``_in_cost``.
    """
    bags = bag_rows.select(
        *ELEMENT_VERSION_KEY, F.lit(True).alias("_is_bag"), "param_name",
        F.col("param_value_string").alias("_s"), F.col("param_value_boolean").alias("_b"),
        bag_order().alias("_bord"),
        F.lit(None).cast("decimal(18,2)").alias("_cost"), F.lit(None).cast("decimal(18,2)").alias("_cost_unit"),
        F.lit(None).cast("struct<kafka_ts:timestamp,topic_partition:int,msg_offset:bigint,item_pos:int>")
        .alias("_cord"))
    costs = cost_rows.select(
        *ELEMENT_VERSION_KEY, F.lit(False).alias("_is_bag"), F.lit(None).cast("string").alias("param_name"),
        F.lit(None).cast("string").alias("_s"), F.lit(None).cast("boolean").alias("_b"),
        F.lit(None).cast("struct<bag_id:bigint,express_id:bigint,entry_pos:int>").alias("_bord"),
        F.col("cost").alias("_cost"), F.col("cost_unit").alias("_cost_unit"),
        F.struct("kafka_ts", "topic_partition", "msg_offset", "item_pos").alias("_cord"))
    rows = deal_slices(bags.unionByName(costs), ELEMENT_VERSION_KEY, slices)
    name, is_bag = F.col("param_name"), F.col("_is_bag")
    aggs = [F.max_by("_s", F.when(is_bag & (name == p), F.col("_bord"))).alias(p) for p in REPORT_STRING_PARAMS]
    aggs += [F.max_by("_b", F.when(is_bag & (name == p), F.col("_bord"))).alias(p) for p in REPORT_BOOLEAN_PARAMS]
    aggs += [F.max_by(f"_{p}", F.col("_cord")).alias(p) for p in REPORT_COST_PARAMS]
    aggs += [
        F.max(is_bag).alias("_in_bags"),
        F.max(is_bag & name.isin(include)).alias("_in_include"),
        F.max(~is_bag).alias("_in_cost"),
    ]
    return rows.groupBy(*ELEMENT_VERSION_KEY).agg(*aggs)
