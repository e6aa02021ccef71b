"""Strict reading of JSON texts: one value of the expected shape and nothing after it.

Spark's JSON functions stop at the end of the first value and read numbers as text where
text is expected. Texts are therefore parsed as the only item of a list in an object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt"
OPTIONS = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE", "allowSingleQuotes": "false"}


def parse_single(text: Column, kind: str) -> Column:
    """``struct(value array<kind>, _corrupt)`` of a text; pass it to ``single_value``."""
    return F.from_json(_wrapped(text), f"struct<value: array<{kind}>, {CORRUPT}: string>", OPTIONS)


def single_value(text: Column, parsed: Column) -> Column:
    """The value of a text that holds one value of the parsed kind; null for any other text."""
    # A text may close the list itself and go on with another key. Only after ']' and ',' is that possible.
    alone = F.when(text.rlike(r"\]\s*,"), F.size(F.json_object_keys(_wrapped(text))) == 1).otherwise(True)
    return F.when(parsed[CORRUPT].isNull() & (F.size(parsed["value"]) == 1) & alone, F.get(parsed["value"], 0))


def _wrapped(text: Column) -> Column:
    return F.concat(F.lit('{"value":['), text, F.lit("]}"))


def holds_other_than_text(item: Column, names: list[str]) -> Column:
    """True if a variant object has a value other than text or null under one of ``names``."""
    kinds = F.array(*[F.schema_of_variant(F.try_variant_get(item, f"$.{name}", "variant")) for name in names])
    return F.exists(kinds, lambda kind: F.coalesce(~kind.isin("STRING", "VOID"), F.lit(False)))
