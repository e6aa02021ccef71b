"""Column placement helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated exactly once per row.

    The optimizer inlines a plain derived column into every later filter and
    projection that uses it, so an expensive expression such as a JSON parse can
    run several times per row. Producing it through a one-element generator makes
    it an attribute of its own that later operators read instead of recompute.
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))
