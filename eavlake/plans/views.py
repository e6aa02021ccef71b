"""Dashboard read path: the reports as temporary views for direct SQL queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from eavlake.operators.blobs import update_log_rows
from eavlake.plans import bags, elements, topics
from eavlake.sources import tables


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register the current tables and wide reports as temporary views; return their names."""
    views = {
        "materials": topics.materials_last_wins(spark, data_dir),
        "element_costs": topics.costs_last_wins(spark, data_dir),
        "element_properties": bags.property_bags_to_eav(spark, data_dir),
        "materials_wide": topics.materials_wide(spark, data_dir),
        "elements_wide": elements.elements_wide(spark, data_dir),
        "model_report": elements.model_report(spark, data_dir),
        "update_log": update_log_rows(tables.upload_requests(spark, data_dir)),
        "totals_over_time": topics.totals_over_time(spark, data_dir),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
