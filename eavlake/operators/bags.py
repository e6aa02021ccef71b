"""Element property bags to typed element EAV rows.

A bag is one element of one model version with a JSON object of properties. Each
entry becomes one row unless its name is empty or its value is falsy (null, false,
0 or ''), so booleans are only ever stored as true. Strings go to the string
column, numbers are narrowed to float32 and kept at 2 decimals, arrays and objects
are stored as their compact JSON text (entries in source order).

The object is parsed once into ``map<string, variant>`` for value types; only bags
that hold a nested array or object are parsed a second time as
``map<string, string>``, whose values keep the nested JSON text in source order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eavlake.functions.columns import with_computed
from eavlake.functions.json import parse_single, single_value
from eavlake.functions.numbers import ELEMENT_SCALE, to_decimal
from eavlake.functions.timestamps import is_rfc3339, key_instant

MISSING_GLOBAL_ID = "missing global id"
MISSING_PROPERTIES = "missing properties"
INVALID_TIMESTAMP = "invalid timestamp"

NUMERIC_VARIANT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _with_properties(bags: DataFrame) -> DataFrame:
    """Adds ``_props``, the properties by name; null unless the text is one JSON object."""
    parsed = with_computed(bags, "_json", parse_single(F.col("properties"), "map<string,variant>"))
    return with_computed(parsed, "_props", single_value(F.col("properties"), F.col("_json"))).drop("_json")


def bag_reason(props: Column) -> Column:
    """First reason a bag row gives no rows at all, or null."""
    gid = F.col("global_id")
    return (F.when(gid.isNull() | (gid == ""), F.lit(MISSING_GLOBAL_ID))
            .when(props.isNull() | (F.size(props) == 0), F.lit(MISSING_PROPERTIES))
            .when(~is_rfc3339(F.col("timestamp")), F.lit(INVALID_TIMESTAMP)))


def bag_rejects(bags: DataFrame) -> DataFrame:
    """One row per distinct (bag_id, express_id) that yields no EAV rows, with the reason."""
    judged = _with_properties(bags).select("bag_id", "express_id", "project", "filename", bag_reason(F.col("_props")).alias("reason"))
    return judged.where(F.col("reason").isNotNull()).dropDuplicates(["bag_id", "express_id"])


def _value_kind(t: Column) -> Column:
    """Kind of a property value by the name of its variant type."""
    return (F.when(t == "STRING", F.lit("string"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .when(t.isin(*NUMERIC_VARIANT_TYPES) | t.startswith("DECIMAL"), F.lit("number"))
            .when(t.startswith("ARRAY") | t.startswith("OBJECT"), F.lit("json"))
            .otherwise(F.lit("null")))


def bag_entries(bags: DataFrame) -> DataFrame:
    """Typed, non-falsy entries of usable bag rows, before per-key resolution.

    Output: project, filename, timestamp (100 ms key), id, param_name, the five EAV
    value columns, and bag_id, express_id, entry_pos for ordering conflicts.
    """
    nested = F.col("properties").rlike(r"(?s)\[|\{.*\{")
    usable = _with_properties(bags).where(bag_reason(F.col("_props")).isNull()).select(
        "bag_id", "express_id", "project", "filename", key_instant("timestamp").alias("timestamp"),
        F.col("global_id").alias("id"), "_props",
        F.when(nested, F.from_json(F.col("properties"), "map<string,string>", {"allowSingleQuotes": "false"})).alias("_text"))
    entries = usable.select(
        "bag_id", "express_id", "project", "filename", "timestamp", "id", "_text",
        F.posexplode("_props").alias("entry_pos", "param_name", "_v"))
    # A value is read only as what it is: trying a text as a number or boolean costs more than all the rest.
    entries = with_computed(entries, "_type", F.schema_of_variant("_v"))
    entries = with_computed(entries, "_kind", _value_kind(F.col("_type")))
    v, k = F.col("_v"), F.col("_kind")
    typed = entries.select(
        "bag_id", "express_id", "entry_pos", "project", "filename", "timestamp", "id", "param_name",
        "_kind",
        F.when(k == "string", F.try_variant_get(v, "$", "string")).alias("_s"),
        F.when(k == "number", F.try_variant_get(v, "$", "double")).alias("_d"),
        F.when(k == "boolean", F.try_variant_get(v, "$", "boolean")).alias("_b"),
        F.when(k == "json", F.element_at(F.col("_text"), F.col("param_name"))).alias("_json"),
    )
    falsy = ((k == "null") | ((k == "string") & (F.col("_s") == "")) | ((k == "boolean") & ~F.col("_b"))
             | ((k == "number") & (F.col("_d") == 0)))
    kept = typed.where((F.col("param_name") != "") & ~falsy)
    return kept.select(
        "project", "filename", "timestamp", "id", "param_name",
        F.when(k == "string", F.col("_s")).when(k == "json", F.col("_json")).alias("param_value_string"),
        F.when(k == "number", to_decimal(F.col("_d"), ELEMENT_SCALE)).alias("param_value_number"),
        F.when(k == "boolean", F.col("_b")).alias("param_value_boolean"),
        F.lit(None).cast("timestamp").alias("param_value_date"),
        F.when(k == "json", F.lit("string")).otherwise(k).alias("param_type"),
        "bag_id", "express_id", "entry_pos",
    )


def bag_order() -> Column:
    """Conflict order of bag rows: the highest (bag_id, express_id) wins."""
    return F.struct("bag_id", "express_id", "entry_pos")


def include_names(include: str | list[str] | None) -> list[str]:
    """An include list as given in configuration: comma-split, no trimming; empty keeps all."""
    if include is None:
        return []
    if isinstance(include, str):
        return [] if include == "" else include.split(",")
    return list(include)
