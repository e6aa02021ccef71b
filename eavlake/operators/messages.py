"""Parse and validate landed LCA and cost topic records.

A record's payload is a JSON envelope ``{project, filename, timestamp, data: [...]}``.
Validation follows the producer's rules, first failure wins:

1. 'parse error'        not a JSON object of the message shape (wrong field type,
                        number beyond float32 range, truncated text)
2. 'missing project field', 'missing filename field', 'missing timestamp field'
3. 'empty data field'   data missing, null or []
4. 'invalid timestamp'  not strict RFC3339
5. 'key too long'       project, filename or an item id over 255 characters

Field names match case-insensitively; fields that the shape does not have may hold
anything. The check runs on the executors that read the records; nothing is shuffled here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eavlake.functions.columns import with_computed
from eavlake.functions.json import holds_other_than_text, parse_single, single_value
from eavlake.functions.numbers import beyond_float32
from eavlake.functions.timestamps import is_rfc3339, key_instant

# Reject reasons of topic records, in check order.
PARSE_ERROR = "parse error"
MISSING_PROJECT = "missing project field"
MISSING_FILENAME = "missing filename field"
MISSING_TIMESTAMP = "missing timestamp field"
EMPTY_DATA = "empty data field"
INVALID_TIMESTAMP = "invalid timestamp"
KEY_TOO_LONG = "key too long"

MAX_KEY_LENGTH = 255

# LCA item fields: the material name and six indicators, in table order.
LCA_NUMBER_FIELDS = ["gwp_absolute", "gwp_relative", "penr_absolute", "penr_relative",
                     "ubp_absolute", "ubp_relative"]
LCA_PARAMS = ["mat_kbob"] + LCA_NUMBER_FIELDS
COST_NUMBER_FIELDS = ["cost", "cost_unit"]


@dataclass(frozen=True)
class MessageKind:
    """Shape of one topic's items."""

    source: str
    item_schema: T.StructType
    number_fields: tuple[str, ...]

    @property
    def field_names(self) -> list[str]:
        return ["project", "filename", "timestamp", "data"] + [f.name for f in self.item_schema.fields]


LCA = MessageKind(
    "lca",
    T.StructType([T.StructField("id", T.StringType()), T.StructField("sequence", T.IntegerType()),
                  T.StructField("mat_kbob", T.StringType())]
                 + [T.StructField(n, T.DoubleType()) for n in LCA_NUMBER_FIELDS]),
    tuple(LCA_NUMBER_FIELDS),
)
COST = MessageKind(
    "cost",
    T.StructType([T.StructField("id", T.StringType())]
                 + [T.StructField(n, T.DoubleType()) for n in COST_NUMBER_FIELDS]),
    tuple(COST_NUMBER_FIELDS),
)


def envelope_schema(kind: MessageKind) -> T.StructType:
    return T.StructType([
        T.StructField("project", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("data", T.ArrayType(kind.item_schema)),
    ])


# A JSON key holding an upper-case letter: only such payloads need key folding.
_UPPER_KEY = r'"[^"\\]*[A-Z][^"\\]*"\s*:'


def fold_keys(text: Column, names: list[str]) -> Column:
    """Rewrite keys that equal one of ``names`` up to case to their lower-case spelling.

    JSON keys of the message shape match case-insensitively. Payloads whose keys are
    already lower case (nearly all) skip the rewrite after one pattern test.
    """
    folded = text
    for name in names:
        folded = F.regexp_replace(folded, rf'(?i)"{name}"(\s*):', f'"{name}"$1:')
    return F.when(text.rlike(_UPPER_KEY), folded).otherwise(text)


def suspect_value(text: Column, names: list[str]) -> Column:
    """True when some key spelt like one of ``names`` (any case), at any depth, holds a value other than text or null.

    JSON readers turn such values into text, where the message shape wants text. Few payloads
    have any, and only those are looked at closely.
    """
    pattern = r'(?i)"(?:' + "|".join(names) + r')"\s*:\s*[-0-9tf\[{]'
    return F.coalesce(text.rlike(pattern), F.lit(False))


def parse_records(records: DataFrame, kind: MessageKind) -> DataFrame:
    """Parse payloads of landed records and attach the first reject reason.

    Input columns: topic_partition, msg_offset, kafka_ts, payload. Records whose
    payload is null or empty are skipped. Output adds ``msg`` (parsed envelope),
    ``reason`` (null when valid) and ``key_ts`` (100 ms key instant when valid).
    """
    payload = F.col("payload")
    folded = fold_keys(payload, kind.field_names)
    parsed = with_computed(records.where(payload.isNotNull() & (payload != "")), "_json",
                           parse_single(folded, envelope_schema(kind).simpleString()))
    parsed = with_computed(parsed, "msg", single_value(payload, F.col("_json"))).drop("_json")
    m = F.col("msg")
    data = m["data"]
    out_of_range = F.exists(data, lambda it: _any([beyond_float32(it[n]) for n in kind.number_fields]))
    long_id = F.exists(data, lambda it: F.length(it["id"]) > MAX_KEY_LENGTH)
    texts = ["project", "filename", "timestamp"]
    item_texts = [f.name for f in kind.item_schema.fields if isinstance(f.dataType, T.StringType)]
    raw = F.try_parse_json(folded)
    wrong_text = F.when(suspect_value(payload, texts + item_texts), holds_other_than_text(raw, texts) | F.coalesce(
        F.exists(F.try_variant_get(raw, "$.data", "array<variant>"), lambda it: holds_other_than_text(it, item_texts)), F.lit(False)))
    reason = (
        F.when(m.isNull() | F.coalesce(out_of_range, F.lit(False)) | F.coalesce(wrong_text, F.lit(False)), F.lit(PARSE_ERROR))
        .when(F.coalesce(m["project"], F.lit("")) == "", F.lit(MISSING_PROJECT))
        .when(F.coalesce(m["filename"], F.lit("")) == "", F.lit(MISSING_FILENAME))
        .when(F.coalesce(m["timestamp"], F.lit("")) == "", F.lit(MISSING_TIMESTAMP))
        .when(data.isNull() | (F.size(data) == 0), F.lit(EMPTY_DATA))
        .when(~is_rfc3339(m["timestamp"]), F.lit(INVALID_TIMESTAMP))
        .when((F.length(m["project"]) > MAX_KEY_LENGTH) | (F.length(m["filename"]) > MAX_KEY_LENGTH)
              | F.coalesce(long_id, F.lit(False)), F.lit(KEY_TOO_LONG))
    )
    return (parsed.withColumn("reason", reason)
            .withColumn("key_ts", F.when(F.col("reason").isNull(), key_instant(m["timestamp"]))))


DUPLICATE_KEY = "duplicate key in record"


def refuse_duplicate_keys(parsed: DataFrame, kind: MessageKind) -> DataFrame:
    """Strict writing: a valid record holding one item key twice is rejected whole.

    The key of an item is (id, sequence) for LCA layers and id for cost items,
    within the record's envelope. Other records pass unchanged.
    """
    return parsed.withColumn("reason", F.when(F.col("reason").isNull() & holds_key_twice(kind),
                                              F.lit(DUPLICATE_KEY)).otherwise(F.col("reason")))


def holds_key_twice(kind: MessageKind) -> Column:
    """True if two items of a parsed record have the same key."""
    def key(item: Column) -> Column:
        name = F.coalesce(item["id"], F.lit(""))
        # As one text, since distinct texts are found by hash and distinct structs by comparing all pairs.
        return F.concat(F.coalesce(item["sequence"], F.lit(0)).cast("string"), F.lit(" "), name) if kind is LCA else name

    keys = F.transform(F.col("msg.data"), key)
    return F.coalesce(F.size(keys) > F.size(F.array_distinct(keys)), F.lit(False))


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic_partition, msg_offset): records landed twice are identical copies."""
    return records.dropDuplicates(["topic_partition", "msg_offset"])


def envelopes(records: DataFrame, kind: MessageKind) -> DataFrame:
    """One row per distinct non-empty record with its envelope fields and reject reason.

    The payload is parsed on the map side and only the small envelope row is
    shuffled for de-duplication, never the payload itself.
    """
    parsed = parse_records(records, kind)
    m = F.col("msg")
    ok = F.col("reason").isNull() | (F.col("reason") != PARSE_ERROR)
    out = parsed.select(
        "topic_partition", "msg_offset", "kafka_ts",
        F.when(ok, m["project"]).alias("project"),
        F.when(ok, m["filename"]).alias("filename"),
        F.when(ok, m["timestamp"]).alias("timestamp_text"),
        "key_ts",
        F.when(ok, F.size(m["data"])).cast("int").alias("n_items"),
        "reason",
    )
    return out.dropDuplicates(["topic_partition", "msg_offset"])


def valid_items(records: DataFrame, kind: MessageKind) -> DataFrame:
    """Items of valid records with their envelope and record position.

    Output: topic_partition, msg_offset, kafka_ts, item_pos, project, filename,
    timestamp (100 ms key instant), item (struct of the raw item fields). Copies of a
    record landed twice are not removed here; callers that resolve by key do not
    need it, listing callers de-duplicate the records first.
    """
    return items_of_parsed(parse_records(records, kind))


def items_of_parsed(parsed: DataFrame) -> DataFrame:
    """``valid_items`` of records already run through ``parse_records``."""
    parsed = parsed.where(F.col("reason").isNull())
    return parsed.select(
        "topic_partition", "msg_offset", "kafka_ts",
        F.col("msg.project").alias("project"),
        F.col("msg.filename").alias("filename"),
        F.col("key_ts").alias("timestamp"),
        F.posexplode("msg.data").alias("item_pos", "item"),
    )


def order_key() -> Column:
    """Arrival order of an item: later (kafka_ts, partition, offset, position) wins."""
    return F.struct("kafka_ts", "topic_partition", "msg_offset", "item_pos")
