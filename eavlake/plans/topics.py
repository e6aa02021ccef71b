"""Jobs over the LCA and cost topics: validation, unpivot, current tables, reports.

The current material table (one row per layer key and parameter) is resolved at
the *layer* level: every LCA item carries all seven parameters, so the latest item
of a layer supplies the latest value of each of its seven rows. Resolving items
instead of EAV rows shuffles seven times fewer rows; the unpivot that follows is
narrow. The same holds for cost items (two parameters each).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eavlake.functions.numbers import ELEMENT_SCALE, MATERIAL_SCALE, narrow_float32, to_decimal
from eavlake.functions.timestamps import format_rfc3339_millis
from eavlake.operators import eav
from eavlake.operators.messages import (COST, LCA, LCA_NUMBER_FIELDS, MessageKind, distinct_records,
                                        envelopes, holds_key_twice, items_of_parsed, order_key, parse_records, valid_items)
from eavlake.operators.resolve import deal_slices, latest_by_key
from eavlake.session import materialize, new_workspace
from eavlake.sources import tables

LAYER_KEY = ["project", "filename", "timestamp", "id", "sequence"]
ELEMENT_VERSION_KEY = ["project", "filename", "timestamp", "id"]
VERSION_KEY = ["project", "filename", "timestamp"]
LAYER_VALUES = ["mat_kbob"] + LCA_NUMBER_FIELDS
ITEM_COLUMNS = ["topic_partition", "msg_offset", "kafka_ts", "item_pos", "project", "filename", "timestamp"]


def _records(spark: SparkSession, data_dir: str, kind: MessageKind) -> DataFrame:
    return tables.lca_messages(spark, data_dir) if kind is LCA else tables.cost_messages(spark, data_dir)


# ---------------------------------------------------------------- validation

def lca_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct non-empty LCA record with its envelope fields and first reject reason."""
    return envelopes(tables.lca_messages(spark, data_dir), LCA)


def cost_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct non-empty cost record with its envelope fields and first reject reason."""
    return envelopes(tables.cost_messages(spark, data_dir), COST)


def rejected_records(records: DataFrame, kind: MessageKind, parsed: bool = False) -> DataFrame:
    """Quarantine rows (source, partition, offset, raw payload, reason) of one topic.

    ``parsed``: the records already went through ``parse_records``.
    """
    bad = (records if parsed else parse_records(records, kind)).where(F.col("reason").isNotNull())
    return (bad.select(F.lit(kind.source).alias("source"), "topic_partition", "msg_offset", "payload", "reason")
            .dropDuplicates(["topic_partition", "msg_offset"]))


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine table of rejected LCA and cost records, written and read back; valid records never appear."""
    return materialize(rejected_records(tables.lca_messages(spark, data_dir), LCA).unionByName(
        rejected_records(tables.cost_messages(spark, data_dir), COST)), "message_rejects")


# ---------------------------------------------------------------- items and EAV rows

def lca_layers(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed layer rows (one per item) of valid LCA records, with arrival order columns."""
    src = distinct_records(records) if dedupe else records
    return eav.lca_layer_values(valid_items(src, LCA))


def cost_items(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed cost rows (one per item) of valid cost records, with arrival order columns."""
    src = distinct_records(records) if dedupe else records
    return eav.cost_item_values(valid_items(src, COST))


def lca_items_to_eav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven typed rows per layer item of every valid LCA record, without merging."""
    layers = lca_layers(tables.lca_messages(spark, data_dir))
    keep = ["topic_partition", "msg_offset", "item_pos", "project", "filename", "timestamp", "id", "sequence"]
    return eav.unpivot(layers, keep, eav.LCA_WIDE_PARAMS, MATERIAL_SCALE)


def cost_items_to_eav(spark: SparkSession, data_dir: str) -> DataFrame:
    """cost and cost_unit rows per item of every valid cost record, without merging."""
    items = cost_items(tables.cost_messages(spark, data_dir))
    keep = ["topic_partition", "msg_offset", "item_pos", "project", "filename", "timestamp", "id"]
    return eav.unpivot(items, keep, eav.COST_WIDE_PARAMS, ELEMENT_SCALE)


# ---------------------------------------------------------------- current tables

def latest_layers(records: DataFrame, slices: int = 1) -> DataFrame:
    """Latest item per layer key (project, filename, timestamp, id, sequence).

    Copies of a record landed twice are identical, so they need no de-duplication
    before a last-wins resolution: skipping it saves a shuffle of the payloads.
    ``slices``: of text that the records fill.
    """
    layers = deal_slices(lca_layers(records, dedupe=False), LAYER_KEY, slices)
    return latest_by_key(layers, LAYER_KEY, order_key(), LAYER_VALUES)


def latest_costs(records: DataFrame, slices: int = 1) -> DataFrame:
    """Latest cost item per element version (project, filename, timestamp, id)."""
    items = deal_slices(cost_items(records, dedupe=False), ELEMENT_VERSION_KEY, slices)
    return latest_by_key(items, ELEMENT_VERSION_KEY, order_key(), ["cost", "cost_unit"])


def current_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest item per layer key of the whole LCA topic."""
    return latest_layers(tables.lca_messages(spark, data_dir), tables.slices_of(spark, data_dir, "lca_messages"))


def current_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest cost item per element version of the whole cost topic."""
    return latest_costs(tables.cost_messages(spark, data_dir), tables.slices_of(spark, data_dir, "cost_messages"))


def materials_from_layers(layers: DataFrame) -> DataFrame:
    return eav.unpivot(layers, LAYER_KEY, eav.LCA_WIDE_PARAMS, MATERIAL_SCALE)


def costs_from_items(items: DataFrame) -> DataFrame:
    return eav.unpivot(items, ELEMENT_VERSION_KEY, eav.COST_WIDE_PARAMS, ELEMENT_SCALE)


def materials_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current material EAV table rebuilt from the whole LCA topic, latest value per key."""
    return materials_from_layers(current_layers(spark, data_dir))


def costs_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cost rows of the element EAV table rebuilt from the whole cost topic."""
    return costs_from_items(current_costs(spark, data_dir))


def materials_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element layer of each model version: material and six indicators."""
    return current_layers(spark, data_dir)


def materials_as_of(spark: SparkSession, data_dir: str,
                    instant: dt.datetime = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The current material table as it stood at ``instant``: records delivered by then only."""
    records = tables.lca_messages(spark, data_dir).where(F.col("kafka_ts") <= F.lit(instant))
    return materials_from_layers(latest_layers(records, tables.slices_of(spark, data_dir, "lca_messages")))


def _fold(c: str) -> Column:
    return F.lower(F.rtrim(F.col(c)))


def ci_key_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current material table under a case- and trailing-space-insensitive key collation.

    project and filename fold to lower case without trailing spaces (id stays exact);
    values come from the latest row of the folded key and the displayed spelling from
    its earliest row, as an UPDATE never rewrites a stored key. Parameter names are
    the seven fixed lower-case LCA names, so folding them changes nothing.
    """
    layers = (lca_layers(tables.lca_messages(spark, data_dir), dedupe=False)
              .withColumn("_p", _fold("project")).withColumn("_f", _fold("filename")))
    key = ["_p", "_f", "timestamp", "id", "sequence"]
    order = order_key()
    resolved = layers.groupBy(*key).agg(
        F.max_by(F.struct(*LAYER_VALUES), order).alias("_v"),
        F.min_by(F.struct("project", "filename"), order).alias("_k"),
    ).select(F.col("_k.project").alias("project"), F.col("_k.filename").alias("filename"),
             "timestamp", "id", "sequence", *[F.col("_v")[c].alias(c) for c in LAYER_VALUES])
    return materials_from_layers(resolved)


# ---------------------------------------------------------------- checks on the topics

def in_batch_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Material keys occurring in two or more items of one LCA record.

    Records without a repeated key are left out where they are read. Items of the others are compared
    as a whole, since each carries all parameters, and copies of a record fall together by position.
    """
    parsed = parse_records(tables.lca_messages(spark, data_dir), LCA).where(F.col("reason").isNull() & holds_key_twice(LCA))
    layers = eav.lca_layer_values(items_of_parsed(parsed)).drop("kafka_ts").distinct()
    key, n = ["topic_partition", "msg_offset", *LAYER_KEY], F.count(F.lit(1))
    differing = [F.struct(F.lit(p).alias("param_name"), n.cast("int").alias("n"),
                          (~F.min(p).eqNullSafe(F.max(p)) | ~F.count(p).isin(F.lit(0), n)).alias("differing")) for p in LAYER_VALUES]
    found = layers.groupBy(*key).agg(F.array(*differing).alias("_params"), n.alias("_n")).where("_n >= 2")
    return found.select(*key, F.inline("_params")).select(*key, "param_name", "n", "differing")


def value_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Material keys whose value a later LCA record changed, with superseded and current value.

    Works on layer rows (one per item) ordered by arrival within each layer key; the
    seven parameters are compared side by side and unpivoted at the end, so the
    window shuffles items, not seven times as many EAV rows.
    """
    layers = lca_layers(tables.lca_messages(spark, data_dir))
    w = Window.partitionBy(*LAYER_KEY).orderBy("kafka_ts", "topic_partition", "msg_offset", "item_pos")
    order = order_key()
    per_param = []
    for p in LAYER_VALUES:
        prev = F.lag(p).over(w)
        changed = ~F.col(p).eqNullSafe(prev) & (F.row_number().over(w) > 1)
        per_param.append((p, prev.alias(f"_prev_{p}"), changed.alias(f"_chg_{p}")))
    flagged = layers.select(*LAYER_KEY, "kafka_ts", "topic_partition", "msg_offset", "item_pos", *LAYER_VALUES,
                            *[x[1] for x in per_param], *[x[2] for x in per_param])
    aggs = []
    for p in LAYER_VALUES:
        chg = F.col(f"_chg_{p}")
        aggs += [
            F.sum(chg.cast("int")).cast("int").alias(f"_n_{p}"),
            F.max_by(F.col(f"_prev_{p}"), F.when(chg, order)).alias(f"_pv_{p}"),
            F.max_by(F.col(p), order).alias(f"_cv_{p}"),
        ]
    agg = flagged.groupBy(*LAYER_KEY).agg(*aggs)
    rows = []
    for p in LAYER_VALUES:
        is_str = p == "mat_kbob"
        num_t = f"decimal(18,{MATERIAL_SCALE})"
        rows.append(F.struct(
            F.lit(p).alias("param_name"),
            (F.col(f"_pv_{p}") if is_str else F.lit(None).cast("string")).alias("previous_string"),
            (F.lit(None).cast(num_t) if is_str else F.col(f"_pv_{p}")).alias("previous_number"),
            (F.col(f"_cv_{p}") if is_str else F.lit(None).cast("string")).alias("current_string"),
            (F.lit(None).cast(num_t) if is_str else F.col(f"_cv_{p}")).alias("current_number"),
            F.col(f"_n_{p}").alias("changes"),
        ))
    return agg.select(*LAYER_KEY, F.inline(F.array(*rows))).where(F.col("changes") > 0)


def number_narrowing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each LCA gwp_absolute value is stored: as sent, as float32, at 6 and 2 decimals."""
    items = valid_items(distinct_records(tables.lca_messages(spark, data_dir)), LCA)
    sent = F.col("item.gwp_absolute")
    return items.where(sent.isNotNull()).select(
        "topic_partition", "msg_offset", "item_pos",
        sent.alias("sent"), narrow_float32(sent).alias("as_float"),
        to_decimal(sent, MATERIAL_SCALE).alias("dec6"), to_decimal(sent, ELEMENT_SCALE).alias("dec2"))


def oversized_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid numbers too large for their table's column, which are stored as null there."""
    parts = []
    for kind, scale in ((LCA, MATERIAL_SCALE), (COST, ELEMENT_SCALE)):
        items = valid_items(_records(spark, data_dir, kind), kind)
        numbers = F.array(*[F.struct(F.lit(n).alias("param_name"), F.col("item")[n].alias("sent")) for n in kind.number_fields])
        rows = items.select(F.lit(kind.source).alias("source"), *[c for c in items.columns if c != "item"], F.col("item.id").alias("id"), F.inline(numbers))
        parts.append(rows.where(F.col("sent").isNotNull() & to_decimal("sent", scale).isNull()))
    return parts[0].unionByName(parts[1]).dropDuplicates(["source", "topic_partition", "msg_offset", "item_pos", "param_name"])


def _both_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return (lca_envelopes(spark, data_dir).withColumn("source", F.lit("lca"))
            .unionByName(cost_envelopes(spark, data_dir).withColumn("source", F.lit("cost"))))


def _skipped(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = []
    for kind in (LCA, COST):
        r = _records(spark, data_dir, kind)
        parts.append(r.where(F.col("payload").isNull() | (F.col("payload") == ""))
                     .select(F.lit(kind.source).alias("source"), "topic_partition", "msg_offset")
                     .dropDuplicates(["topic_partition", "msg_offset"]))
    return parts[0].unionByName(parts[1])


def op_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records processed, rejected and EAV rows written per source and outcome."""
    env = _both_envelopes(spark, data_dir)
    per_item = F.when(F.col("source") == "lca", F.lit(7)).otherwise(F.lit(2))
    judged = env.groupBy("source", "reason").agg(
        F.count(F.lit(1)).alias("records"),
        F.when(F.col("reason") == "parse error", F.lit(None).cast("bigint"))
         .otherwise(F.sum("n_items").cast("bigint")).alias("items"),
        F.when(F.col("reason").isNull(), F.sum("n_items") * F.first(per_item))
         .otherwise(F.lit(0)).cast("bigint").alias("eav_rows"),
    )
    skipped = (_skipped(spark, data_dir).groupBy("source").agg(F.count(F.lit(1)).alias("records"))
               .select("source", F.lit("skipped").alias("reason"), "records",
                       F.lit(None).cast("bigint").alias("items"), F.lit(0).cast("bigint").alias("eav_rows")))
    return judged.unionByName(skipped)


def _lag_seconds(env: DataFrame) -> Column:
    return (F.unix_micros("kafka_ts") - F.unix_micros("key_ts")) / F.lit(1_000_000.0)


def delivery_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate delivery-lag percentiles per topic and UTC day of arrival."""
    env = _both_envelopes(spark, data_dir).where(F.col("reason").isNull())
    utc_day = F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"),
                                           F.col("kafka_ts").cast("timestamp_ntz")))
    lag = _lag_seconds(env)
    q = F.percentile_approx(lag, [0.5, 0.95], 10000)
    return (env.groupBy("source", utc_day.alias("day"))
            .agg(F.count(F.lit(1)).alias("records"), q.alias("_q"), F.max(lag).alias("max_lag"))
            .select("source", "day", "records", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    "max_lag"))


def late_records(spark: SparkSession, data_dir: str, threshold: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Valid records delivered more than ``threshold`` after their model version time."""
    env = _both_envelopes(spark, data_dir).where(F.col("reason").isNull())
    lag_micros = F.unix_micros("kafka_ts") - F.unix_micros("key_ts")
    limit = int(threshold.total_seconds() * 1_000_000)
    return env.where(lag_micros > F.lit(limit)).select(
        "source", "topic_partition", "msg_offset", "project", "filename",
        F.col("key_ts").alias("timestamp"), "kafka_ts",
        F.floor(lag_micros / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"))


def resent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records whose payload repeats an earlier record of the same topic, per file.

    Payloads are compared through their SHA-256 digest and length, so only 40 bytes
    per record are shuffled; the first arrival per digest is a partial aggregate
    joined back, so even a payload re-sent very often spreads over many tasks.
    """
    parts = []
    for kind in (LCA, COST):
        parsed = parse_records(_records(spark, data_dir, kind), kind).where(F.col("reason").isNull())
        parts.append(parsed.select(
            F.lit(kind.source).alias("source"), "topic_partition", "msg_offset", "kafka_ts",
            F.col("msg.project").alias("project"), F.col("msg.filename").alias("filename"),
            F.sha2("payload", 256).alias("_h"), F.length("payload").alias("_len"),
        ).dropDuplicates(["topic_partition", "msg_offset"]))
    recs = parts[0].unionByName(parts[1])
    order = F.struct("kafka_ts", "topic_partition", "msg_offset")
    first = recs.groupBy("source", "_h", "_len").agg(F.min(order).alias("_first"))
    flagged = recs.join(first, ["source", "_h", "_len"]).withColumn("_resent", order > F.col("_first"))
    return flagged.groupBy("source", "project", "filename").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("_resent").cast("bigint")).alias("resent"))


# ---------------------------------------------------------------- reports on current tables

def totals_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of each LCA indicator and cost parameter per model version.

    Sums are taken on the wide current rows (one per layer or element) and unpivoted
    afterwards; a partial aggregate before the shuffle keeps a huge version cheap.
    """
    layers = current_layers(spark, data_dir)
    costs = current_costs(spark, data_dir)

    def totals(df: DataFrame, source: str, names: list[str]) -> DataFrame:
        agg = df.groupBy(*VERSION_KEY).agg(F.count(F.lit(1)).alias("_n"),
                                           *[F.sum(n).alias(f"_s_{n}") for n in names])
        rows = F.array(*[F.struct(F.lit(n).alias("param_name"),
                                  F.col(f"_s_{n}").cast("decimal(38,6)").alias("total"),
                                  F.col("_n").alias("n_rows")) for n in names])
        return agg.select(F.lit(source).alias("source"), *VERSION_KEY, F.inline(rows))

    return totals(layers, "lca", LCA_NUMBER_FIELDS).unionByName(totals(costs, "cost", ["cost", "cost_unit"]))


def multi_material_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layers per element version, to confirm that multi-layer elements arrive."""
    layers = current_layers(spark, data_dir)
    return layers.groupBy(*ELEMENT_VERSION_KEY).agg(
        F.count_distinct("sequence").alias("layers"),
        F.max("sequence").alias("max_sequence"),
        F.count_distinct(F.when(F.col("mat_kbob") != "", F.col("mat_kbob"))).alias("materials"))


def latest_version_rows(df: DataFrame) -> DataFrame:
    """Rows of the greatest timestamp of each (project, filename).

    The per-file maximum is a tiny aggregate; joining it back on the full version
    key lets AQE broadcast it at run time when it is small, and split the hot
    model's partition when it is not.
    """
    latest = df.groupBy("project", "filename").agg(F.max("timestamp").alias("timestamp"))
    return df.join(latest, VERSION_KEY, "left_semi")


def gwp_by_material(spark: SparkSession, data_dir: str) -> DataFrame:
    """GWP and energy per project and material over the latest version of each file."""
    layers = latest_version_rows(current_layers(spark, data_dir))
    return layers.groupBy("project", "mat_kbob").agg(
        F.count(F.lit(1)).alias("layers"),
        *[F.sum(c).cast("decimal(38,6)").alias(c) for c in ("gwp_absolute", "penr_absolute", "ubp_absolute")])


def gwp_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of absolute GWP per material."""
    layers = current_layers(spark, data_dir).where(F.col("gwp_absolute").isNotNull())
    q = F.percentile_approx(F.col("gwp_absolute").cast("double"), [0.5, 0.9, 0.99], 10000)
    return layers.groupBy("mat_kbob").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "mat_kbob", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def material_kinds_export(layers: DataFrame, costs: DataFrame) -> DataFrame:
    """Union of current material rows (kind 'material') and element cost rows (kind 'element')."""
    num_t = f"decimal(18,{MATERIAL_SCALE})"
    mats = materials_from_layers(layers).select(
        F.lit("material").alias("kind"), "project", "filename", "timestamp", "id", "sequence", "param_name",
        "param_value_string", F.col("param_value_number").cast(num_t).alias("param_value_number"),
        "param_value_boolean", "param_value_date", "param_type")
    els = costs_from_items(costs).select(
        F.lit("element").alias("kind"), "project", "filename", "timestamp", "id",
        F.lit(None).cast("int").alias("sequence"), "param_name",
        "param_value_string", F.col("param_value_number").cast(num_t).alias("param_value_number"),
        "param_value_boolean", "param_value_date", "param_type")
    return mats.unionByName(els)


def data_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full material and element EAV history of every file, all versions kept."""
    return material_kinds_export(current_layers(spark, data_dir),
                                 current_costs(spark, data_dir))


def data_file_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every project and file with material or cost data, with version and row counts."""
    rows = data_file_rows(spark, data_dir)
    return rows.groupBy("project", "filename").agg(
        F.count_distinct("timestamp").alias("versions"),
        F.count(F.when(F.col("kind") == "material", 1)).alias("material_rows"),
        F.count(F.when(F.col("kind") == "element", 1)).alias("element_rows"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))


def file_history(spark: SparkSession, data_dir: str, project: str = "Werkhof Seeblick",
                 filename: str = "WSB_ARC_Gesamtmodell.ifc") -> DataFrame:
    """All versions of one model file's material and cost data (exact name match)."""
    rows = data_file_rows(spark, data_dir)
    return rows.where((F.col("project") == project) & (F.col("filename") == filename))


def item_chunks(spark: SparkSession, data_dir: str, max_items: int = 1000, spread: int = 64) -> DataFrame:
    """Current LCA layers re-published as messages of at most ``max_items`` items.

    Layers of a version are numbered without a single-task window over the version:
    each layer falls in one of ``spread`` hash buckets, bucket sizes (a small
    aggregate) give each bucket its offset, and a window per (version, bucket)
    numbers the layers inside it. Every chunk but the last of a version is full.
    """
    layers = current_layers(spark, data_dir).withColumn(
        "_b", F.pmod(F.xxhash64("id", "sequence"), F.lit(spread)))
    sizes = layers.groupBy(*VERSION_KEY, "_b").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset", F.sum("_size").over(Window.partitionBy(*VERSION_KEY).orderBy("_b")) - F.col("_size"))
    numbered = layers.join(offsets.select(*VERSION_KEY, "_b", "_offset"), VERSION_KEY + ["_b"]).withColumn(
        "_idx", F.col("_offset") + F.row_number().over(
            Window.partitionBy(*VERSION_KEY, "_b").orderBy("id", "sequence")) - 1)
    item = F.struct("id", "sequence", "mat_kbob", *[F.col(c).cast("double").alias(c) for c in LCA_NUMBER_FIELDS])
    chunks = (numbered.withColumn("chunk", F.floor(F.col("_idx") / F.lit(max_items)).cast("int"))
              .groupBy(*VERSION_KEY, "chunk")
              .agg(F.collect_list(item).alias("_data")))
    payload = F.to_json(F.struct(F.col("project"), F.col("filename"),
                                 format_rfc3339_millis("timestamp").alias("timestamp"), F.col("_data").alias("data")))
    return chunks.select(*VERSION_KEY, "chunk", F.size("_data").cast("int").alias("n_items"),
                         payload.alias("payload"))


def publish_chunks(chunks: DataFrame, folder: str | None = None, kafka_servers: str | None = None,
                   topic: str | None = None) -> None:
    """Write chunk messages as JSON records (key = project, value = payload) or to a broker topic.

    Messages are appended: publishing never removes what a folder already holds.
    """
    records = chunks.select(F.col("project").alias("key"), F.col("payload").alias("value"))
    if kafka_servers:
        records.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).option("topic", topic).save()
    else:
        records.write.mode("append").json(folder)


def item_chunks_published(spark: SparkSession, data_dir: str, max_items: int = 1000) -> DataFrame:
    """Chunk messages of the current LCA layers, written to a JSON folder, then returned."""
    chunks = materialize(item_chunks(spark, data_dir, max_items), "item_chunks")
    publish_chunks(chunks, new_workspace(spark, "item_chunk_messages"))
    return chunks
