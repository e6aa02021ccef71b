"""Typed long-format (EAV) rows: unpivot of wide items and the table schemas.

An EAV row carries one parameter of one entity in exactly one of four typed value
columns, named by ``param_type``. Unpivoting is a narrow ``inline`` generator over an
array of structs: one pass, no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eavlake.functions.numbers import ELEMENT_SCALE, MATERIAL_SCALE, to_decimal
from eavlake.operators.messages import LCA_NUMBER_FIELDS

VALUE_COLUMNS = ["param_value_string", "param_value_number", "param_value_boolean",
                 "param_value_date", "param_type"]
ELEMENT_KEY = ["project", "filename", "timestamp", "id", "param_name"]
MATERIAL_KEY = ["project", "filename", "timestamp", "id", "sequence", "param_name"]
ELEMENT_COLUMNS = ["project", "filename", "timestamp", "id", "param_name"] + VALUE_COLUMNS
MATERIAL_COLUMNS = ["project", "filename", "timestamp", "id", "sequence", "param_name"] + VALUE_COLUMNS

STRING, NUMBER, BOOLEAN, DATE = "string", "number", "boolean", "date"


@dataclass(frozen=True)
class Param:
    """One parameter of a wide row: its EAV name, type and the column holding its value."""

    name: str
    kind: str
    column: str


def _typed(param: Param, scale: int) -> Column:
    v = F.col(param.column)
    number_type = f"decimal(18,{scale})"
    return F.struct(
        F.lit(param.name).alias("param_name"),
        (v.cast("string") if param.kind == STRING else F.lit(None).cast("string")).alias("param_value_string"),
        (v.cast(number_type) if param.kind == NUMBER else F.lit(None).cast(number_type)).alias("param_value_number"),
        (v.cast("boolean") if param.kind == BOOLEAN else F.lit(None).cast("boolean")).alias("param_value_boolean"),
        (v.cast("timestamp") if param.kind == DATE else F.lit(None).cast("timestamp")).alias("param_value_date"),
        F.lit(param.kind).alias("param_type"),
    )


def unpivot(df: DataFrame, keep: list[str], params: list[Param], scale: int) -> DataFrame:
    """Each input row gives one EAV row per parameter, in ``params`` order."""
    rows = F.array(*[_typed(p, scale) for p in params])
    return df.select(*keep, F.inline(rows))


def table_params(df: DataFrame, key: list[str]) -> list[Param]:
    """A parameter for every column outside the key, named like the column and typed by the table's own schema."""
    kinds = {T.StringType: STRING, T.BooleanType: BOOLEAN, T.DateType: DATE, T.TimestampType: DATE, T.TimestampNTZType: DATE}
    params = []
    for field in df.schema.fields:
        kind = NUMBER if isinstance(field.dataType, T.NumericType) else kinds.get(type(field.dataType))
        if kind is None and field.name not in key:
            raise ValueError(f"column {field.name} of type {field.dataType.simpleString()} has no place in a typed row")
        if field.name not in key:
            params.append(Param(field.name, kind, "`" + field.name.replace("`", "``") + "`"))
    return params


def unpivot_table(df: DataFrame, key: list[str], scale: int = ELEMENT_SCALE) -> DataFrame:
    """Any wide table as typed EAV rows, one per cell that is not null.

    Columns are taken as they come: one added to the table later gives rows without a change here.
    Numbers too large for the table's number column are refused with an error.
    """
    params = table_params(df, key)
    if not params:
        raise ValueError("the table has no column besides its key")
    cells = F.filter(F.array(*[F.when(F.col(p.column).isNotNull(), _typed(p, scale)) for p in params]), lambda cell: cell.isNotNull())
    return df.select(*key, F.inline(cells))


LCA_WIDE_PARAMS = [Param("mat_kbob", STRING, "mat_kbob")] + [Param(n, NUMBER, n) for n in LCA_NUMBER_FIELDS]
COST_WIDE_PARAMS = [Param("cost", NUMBER, "cost"), Param("cost_unit", NUMBER, "cost_unit")]


def lca_layer_values(items: DataFrame) -> DataFrame:
    """Typed layer columns of LCA items: missing or null fields become '' or 0.

    Numbers are narrowed to float32 and stored half-up at 6 decimals.
    """
    it = F.col("item")
    cols = [
        F.coalesce(it["id"], F.lit("")).alias("id"),
        F.coalesce(it["sequence"], F.lit(0)).alias("sequence"),
        F.coalesce(it["mat_kbob"], F.lit("")).alias("mat_kbob"),
    ] + [to_decimal(F.coalesce(it[n], F.lit(0.0)), MATERIAL_SCALE).alias(n) for n in LCA_NUMBER_FIELDS]
    return items.select(*[c for c in items.columns if c != "item"], *cols)


def cost_item_values(items: DataFrame) -> DataFrame:
    """Typed cost columns of cost items: missing or null numbers become 0.00."""
    it = F.col("item")
    cols = [F.coalesce(it["id"], F.lit("")).alias("id")] + [
        to_decimal(F.coalesce(it[n], F.lit(0.0)), ELEMENT_SCALE).alias(n) for n in ("cost", "cost_unit")]
    return items.select(*[c for c in items.columns if c != "item"], *cols)
