"""EAV bodies posted to the storage API: parse, validate and type.

A body is a JSON array of EAV rows; it is accepted or rejected as a whole, first
failure wins: 'parse error' (not an array of objects with the EAV field types,
sequence not an integer for materials, a number beyond float32 range), 'invalid
timestamp' (a row's timestamp or non-null param_value_date not RFC3339), 'key too
long' (project, filename, id or param_name over 255 characters). Null and [] bodies
are accepted and carry no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eavlake.functions.columns import with_computed
from eavlake.functions.json import holds_other_than_text, parse_single, single_value
from eavlake.functions.numbers import ELEMENT_SCALE, MATERIAL_SCALE, beyond_float32, to_decimal
from eavlake.functions.timestamps import is_rfc3339, key_instant, parse_rfc3339
from eavlake.operators.messages import MAX_KEY_LENGTH, fold_keys, suspect_value

PARSE_ERROR = "parse error"
INVALID_TIMESTAMP = "invalid timestamp"
KEY_TOO_LONG = "key too long"

ELEMENTS, MATERIALS = "elements", "materials"


def _row_schema(route: str) -> T.StructType:
    fields = [T.StructField(n, T.StringType()) for n in ("project", "filename", "timestamp", "id")]
    if route == MATERIALS:
        fields.append(T.StructField("sequence", T.IntegerType()))
    fields += [
        T.StructField("param_name", T.StringType()),
        T.StructField("param_value_string", T.StringType()),
        T.StructField("param_value_number", T.DoubleType()),
        T.StructField("param_value_boolean", T.BooleanType()),
        T.StructField("param_value_date", T.StringType()),
        T.StructField("param_type", T.StringType()),
    ]
    return T.StructType(fields)


def _reason(rows: Column, body: Column, folded: Column, schema: T.StructType) -> Column:
    """First reason to reject a body with these parsed rows, or null."""
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    items = F.try_variant_get(F.try_parse_json(folded), "$", "array<variant>")
    wrong_text = F.when(suspect_value(body, texts), F.exists(items, lambda it: holds_other_than_text(it, texts)))
    bad_shape = ((rows.isNull() & ~body.rlike(r"^\s*null\s*$")) | F.coalesce(wrong_text, F.lit(False))
                 | F.coalesce(F.exists(rows, lambda r: r.isNull() | beyond_float32(r["param_value_number"])),
                              F.lit(False)))
    bad_ts = F.coalesce(F.exists(rows, lambda r: ~is_rfc3339(r["timestamp"]) | (
        r["param_value_date"].isNotNull() & ~is_rfc3339(r["param_value_date"]))), F.lit(False))
    too_long = F.coalesce(F.exists(rows, lambda r: (F.length(r["project"]) > MAX_KEY_LENGTH)
                                   | (F.length(r["filename"]) > MAX_KEY_LENGTH)
                                   | (F.length(r["id"]) > MAX_KEY_LENGTH)
                                   | (F.length(r["param_name"]) > MAX_KEY_LENGTH)), F.lit(False))
    return (F.when(bad_shape, F.lit(PARSE_ERROR)).when(bad_ts, F.lit(INVALID_TIMESTAMP))
            .when(too_long, F.lit(KEY_TOO_LONG)))


def judge_posts(posts: DataFrame, route: str) -> DataFrame:
    """Posts of one route with parsed ``rows`` and ``reason`` (null when accepted).

    Each body is parsed once, where ``posts`` was spread to: a filter on a plain reason would be moved
    to the few tasks that read the table.
    """
    schema, body = _row_schema(route), F.col("body")
    of_route = with_computed(posts.where(F.col("route") == route), "_folded", fold_keys(body, schema.names))
    parsed = with_computed(of_route, "_parsed", parse_single(F.col("_folded"), f"array<{schema.simpleString()}>"))
    rows = with_computed(parsed, "rows", single_value(body, F.col("_parsed")))
    judged = with_computed(rows, "reason", _reason(F.col("rows"), body, F.col("_folded"), schema))
    return judged.select("post_id", "received_at", "route", "body", "rows", "reason")


def _key_struct(r: Column, route: str) -> Column:
    parts = [r["project"], r["filename"], key_instant(r["timestamp"]), r["id"]]
    if route == MATERIALS:
        parts.append(F.coalesce(r["sequence"], F.lit(0)))
    parts.append(r["param_name"])
    return F.struct(*parts)


def post_validation(posts: DataFrame) -> DataFrame:
    """One row per post: rows carried, keys repeated inside the body, and reject reason."""
    out = []
    for route in (ELEMENTS, MATERIALS):
        j = judge_posts(posts, route)
        rows, reason = F.col("rows"), F.col("reason")
        parsed_ok = reason.isNull() | (reason != PARSE_ERROR)
        n_rows = F.when(parsed_ok, F.coalesce(F.size(rows), F.lit(0)))
        keys = F.transform(rows, lambda r: _key_struct(r, route))
        dups = F.coalesce(F.size(rows) - F.size(F.array_distinct(keys)), F.lit(0))
        out.append(j.select("post_id", "route", n_rows.cast("int").alias("n_rows"),
                            F.when(reason.isNull(), dups).cast("int").alias("dup_keys"), "reason"))
    other = posts.where(~F.col("route").isin(ELEMENTS, MATERIALS)).select(
        "post_id", "route", F.lit(None).cast("int").alias("n_rows"), F.lit(None).cast("int").alias("dup_keys"),
        F.lit(PARSE_ERROR).alias("reason"))
    return out[0].unionByName(out[1]).unionByName(other)


def post_rejects(posts: DataFrame, route: str, judged: bool = False) -> DataFrame:
    """Quarantine rows (post_id, reason) of rejected bodies of one route.

    ``judged``: ``posts`` is already the output of ``judge_posts``.
    """
    j = posts if judged else judge_posts(posts, route)
    return j.where(F.col("reason").isNotNull()).select("post_id", "route", "reason")


def post_rows(posts: DataFrame, route: str, judged: bool = False) -> DataFrame:
    """Typed EAV rows of accepted bodies with their arrival order (received_at, post_id, position)."""
    accepted = (posts if judged else judge_posts(posts, route)).where(F.col("reason").isNull())
    exploded = accepted.select("received_at", "post_id", F.posexplode("rows").alias("row_pos", "r"))
    r = F.col("r")
    scale = MATERIAL_SCALE if route == MATERIALS else ELEMENT_SCALE
    cols = [r["project"].alias("project"), r["filename"].alias("filename"),
            key_instant(r["timestamp"]).alias("timestamp"), r["id"].alias("id")]
    if route == MATERIALS:
        cols.append(F.coalesce(r["sequence"], F.lit(0)).alias("sequence"))
    cols += [
        r["param_name"].alias("param_name"),
        r["param_value_string"].alias("param_value_string"),
        to_decimal(r["param_value_number"], scale).alias("param_value_number"),
        r["param_value_boolean"].alias("param_value_boolean"),
        parse_rfc3339(r["param_value_date"]).alias("param_value_date"),
        r["param_type"].alias("param_type"),
    ]
    return exploded.select("received_at", "post_id", "row_pos", *cols)


def post_order() -> Column:
    return F.struct("received_at", "post_id", "row_pos")
