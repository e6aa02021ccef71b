"""IFC (STEP physical file) models as relational tables, and element properties.

Files are cut into statements first (``operators.step``); every later step is a join
on (object_id, express_id).

Property resolution follows the model reader: every registered element starts
with its category and storey level, type-object property sets override those,
and instance property sets override both, by property name only; a winning value
that is '', 0 or false removes the name instead of falling back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eavlake.functions.columns import with_computed
from eavlake.functions.numbers import js_number_text
from eavlake.operators.step import statements
from eavlake.session import materialize

# STEP string literal: quotes doubled inside.
STR = r"'(?:[^']++|'')*+'"
INSTANCE = r"(?s)^\s*+#(\d+)\s*=\s*(\w+)\s*\((.*)\)\s*;$"
# Decoding tokens of a string body: \X2\<UTF-16 hex>\X0\, \X\<Latin-1 byte>, '' and plain runs.
STRING_TOKENS = r"\\X2\\(?:[0-9A-Fa-f]{4})*+\\X0\\|\\X\\[0-9A-Fa-f]{2}|''|[^\\']++|[\\']"

# Nesting that the pattern of an argument allows for at least; deeper texts get a deeper pattern.
USUAL_NESTING = 8

# Classes whose instances never get property rows (spatial structure and assemblies).
EXCLUDED_CATEGORIES = ["IfcBuildingStorey", "IfcBuilding", "IfcSite", "IfcProject", "IfcSpatialZone",
                       "IfcSpatialZoneBoundary", "IfcSpace", "IfcElementAssembly"]

# IFC class names in schema spelling, for classes whose spelling the fallback rule
# ('Ifc' + capitalised rest) does not give. Product, element and spatial classes.
IFC_CLASS_NAMES = [
    "IfcActuator", "IfcAirTerminal", "IfcAirTerminalBox", "IfcAlarm", "IfcAnnotation", "IfcBeam",
    "IfcBeamStandardCase", "IfcBoiler", "IfcBuilding", "IfcBuildingElement", "IfcBuildingElementComponent",
    "IfcBuildingElementPart", "IfcBuildingElementProxy", "IfcBuildingStorey", "IfcCableCarrierFitting",
    "IfcCableCarrierSegment", "IfcCableFitting", "IfcCableSegment", "IfcChimney", "IfcColumn",
    "IfcColumnStandardCase", "IfcCovering", "IfcCurtainWall", "IfcDamper", "IfcDiscreteAccessory",
    "IfcDistributionChamberElement", "IfcDistributionControlElement", "IfcDistributionElement",
    "IfcDistributionFlowElement", "IfcDistributionPort", "IfcDoor", "IfcDoorStandardCase", "IfcDuctFitting",
    "IfcDuctSegment", "IfcDuctSilencer", "IfcElectricAppliance", "IfcElectricDistributionBoard",
    "IfcElectricDistributionPoint", "IfcElectricalElement", "IfcElement", "IfcElementAssembly",
    "IfcElementComponent", "IfcEnergyConversionDevice", "IfcEquipmentElement", "IfcFastener", "IfcFilter",
    "IfcFireSuppressionTerminal", "IfcFlowController", "IfcFlowFitting", "IfcFlowInstrument",
    "IfcFlowMeter", "IfcFlowMovingDevice", "IfcFlowSegment", "IfcFlowStorageDevice", "IfcFlowTerminal",
    "IfcFlowTreatmentDevice", "IfcFooting", "IfcFurnishingElement", "IfcFurniture", "IfcGrid",
    "IfcJunctionBox", "IfcLamp", "IfcLightFixture", "IfcMechanicalFastener", "IfcMember",
    "IfcMemberStandardCase", "IfcOpeningElement", "IfcOpeningStandardCase", "IfcOutlet", "IfcPile",
    "IfcPipeFitting", "IfcPipeSegment", "IfcPlate", "IfcPlateStandardCase", "IfcProject", "IfcProxy",
    "IfcPump", "IfcRailing", "IfcRamp", "IfcRampFlight", "IfcReinforcingBar", "IfcReinforcingElement",
    "IfcReinforcingMesh", "IfcRoof", "IfcSanitaryTerminal", "IfcSensor", "IfcShadingDevice", "IfcSite",
    "IfcSlab", "IfcSlabElementedCase", "IfcSlabStandardCase", "IfcSpace", "IfcSpaceHeater",
    "IfcSpatialZone", "IfcSpatialZoneBoundary", "IfcStair", "IfcStairFlight", "IfcSwitchingDevice",
    "IfcTank", "IfcTendon", "IfcTendonAnchor", "IfcTransportElement", "IfcValve", "IfcVirtualElement",
    "IfcWall", "IfcWallElementedCase", "IfcWallStandardCase", "IfcWasteTerminal", "IfcWindow",
    "IfcWindowStandardCase",
]

PROPERTY_KINDS = {"IFCPROPERTYSINGLEVALUE": "single", "IFCPROPERTYENUMERATEDVALUE": "enumerated",
                  "IFCPROPERTYBOUNDEDVALUE": "bounded", "IFCPROPERTYLISTVALUE": "list"}


# ---------------------------------------------------------------- scanning

def ifc_entities(lines: DataFrame) -> DataFrame:
    """One row per entity instance of the DATA section: express_id, entity, top-level args."""
    found = statements(lines)
    marks = found.select("object_id", "no", F.trim("text").alias("_mark")).where(F.col("_mark").isin("DATA;", "ENDSEC;"))
    first = marks.where(F.col("_mark") == "DATA;").groupBy("object_id").agg(F.min("no").alias("_data"))
    section = (first.join(marks.where(F.col("_mark") == "ENDSEC;"), "object_id", "left").groupBy("object_id", "_data")
               .agg(F.min(F.when(F.col("no") > F.col("_data"), F.col("no"))).alias("_end")))
    inside = (F.col("no") > F.col("_data")) & (F.col("_end").isNull() | (F.col("no") < F.col("_end")))
    parts = lambda i: F.regexp_extract("text", INSTANCE, i)
    ents = found.where(F.col("text").rlike(INSTANCE)).join(section, "object_id").where(inside).select(
        "object_id", parts(1).try_cast("bigint").alias("express_id"), F.upper(parts(2)).alias("entity"),
        split_arguments(parts(3)).alias("args"))
    return ents.where(F.col("express_id").isNotNull()).withColumn("n_args", F.size("args"))


def split_arguments(text: Column) -> Column:
    """Top-level comma-separated parts of a text, trimmed; commas in strings and parentheses split nothing."""
    # An argument is plain text, strings and parentheses, which hold the same one level down.
    opening, closing = rf"\((?:[^()']++|{STR}|", r")*+\)"
    pattern = lambda levels: F.concat(F.lit(rf"(?:[^,()']++|{STR}|"), F.repeat(F.lit(opening), levels), F.lit(r"\(\)"),
                                      F.repeat(F.lit(closing), levels), F.lit(")++"))

    def nesting(t: Column) -> Column:
        marks = F.regexp_extract_all(t, F.lit(rf"{STR}|[()]"), F.lit(0))
        return F.aggregate(marks, F.struct(F.lit(0).alias("now"), F.lit(0).alias("most")), lambda s, m: F.struct(
            (s["now"] + F.when(m == "(", 1).when(m == ")", -1).otherwise(0)).alias("now"),
            F.greatest(s["most"], s["now"] + 1).alias("most")), lambda s: s["most"])

    def split(t: Column) -> Column:
        few = F.length(t) - F.length(F.translate(t, "(", "")) <= USUAL_NESTING
        usual = F.regexp_extract_all(t, pattern(F.lit(USUAL_NESTING)), F.lit(0))
        return F.when(few | (nesting(t) <= USUAL_NESTING), usual).otherwise(F.regexp_extract_all(t, pattern(nesting(t)), F.lit(0)))

    # The one-element array computes the text once for all of its uses.
    parts = F.get(F.transform(F.array(text), split), F.lit(0))
    return F.transform(parts, lambda a: F.trim(a))


# ---------------------------------------------------------------- argument values

def _arg(i: int) -> Column:
    """Argument ``i`` (from 0) of an entity row; null when the entity has fewer arguments."""
    return F.get(F.col("args"), i)


def step_string(arg: Column) -> Column:
    """Decoded text of a STEP string argument; null for '$' or a non-string."""
    body = F.regexp_extract(arg, r"(?s)^'(.*)'$", 1)
    is_str = arg.rlike(r"(?s)^'.*'$")
    tokens = F.regexp_extract_all(body, F.lit(STRING_TOKENS), 0)
    decoded = F.transform(tokens, lambda t: (
        F.when(t.startswith("\\X2\\"),
               F.decode(F.unhex(F.regexp_extract(t, r"^\\X2\\([0-9A-Fa-f]*)\\X0\\$", 1)), "UTF-16BE"))
        .when(t.startswith("\\X\\"), F.decode(F.unhex(F.substring(t, 4, 2)), "ISO-8859-1"))
        .when(t == "''", F.lit("'"))
        .otherwise(t)))
    # Most strings hold no escape: only those with a backslash or a doubled quote are tokenised.
    plain = ~(body.contains("\\") | body.contains("''"))
    return F.when(is_str, F.when(plain, body).otherwise(F.array_join(decoded, "")))


def ref_id(arg: Column) -> Column:
    """Express id of a '#n' reference argument, else null."""
    return F.when(arg.rlike(r"^#\d+$"), F.substring(arg, 2, 30).cast("bigint"))


def ref_list(arg: Column) -> Column:
    """Express ids of a '(#a,#b,...)' list argument; null for '$'."""
    return F.when(arg.startswith("("), F.transform(F.regexp_extract_all(arg, F.lit(r"#(\d+)"), 1),
                                                   lambda x: x.cast("bigint")))


def list_items(arg: Column) -> Column:
    """Top-level items of a parenthesised list argument; null for '$'."""
    inner = F.regexp_extract(arg, r"(?s)^\((.*)\)$", 1)
    return F.when(arg.startswith("("), split_arguments(inner))


def value_text(item: Column) -> Column:
    """struct(value, value_type) of a (typed) STEP value such as IFCLABEL('x') or IFCREAL(2.)."""
    typed = item.rlike(r"(?s)^\w+\s*\(.*\)$")
    bare = F.trim(F.when(typed, F.regexp_extract(item, r"(?s)^\w+\s*\((.*)\)$", 1)).otherwise(item))

    def judge(inner: Column) -> Column:
        of = lambda value, kind: F.struct(value.alias("value"), F.lit(kind).alias("value_type"))
        num = inner.try_cast("double")
        return (F.when(inner.startswith("'"), of(step_string(inner), "string"))
                .when(inner == ".T.", of(F.lit("true"), "boolean")).when(inner == ".F.", of(F.lit("false"), "boolean"))
                .when(num.isNotNull(), of(js_number_text(num), "number")).otherwise(of(inner, "string")))

    # The one-element array computes the text once for all of its uses.
    return F.when(item.isNotNull() & (item != "$"), F.get(F.transform(F.array(bare), judge), F.lit(0)))


def category_name(entity: Column) -> Column:
    """IFC schema spelling of an upper-case class name (IFCWALLSTANDARDCASE -> IfcWallStandardCase)."""
    known = F.create_map(*[x for n in IFC_CLASS_NAMES for x in (F.lit(n.upper()), F.lit(n))])
    rule = F.concat(F.lit("Ifc"), F.initcap(F.lower(F.substring(entity, 4, 200))))
    return F.coalesce(F.element_at(known, entity), rule)


# ---------------------------------------------------------------- model tables

def property_values(ents: DataFrame) -> DataFrame:
    """One typed value text per single, enumerated, bounded or list property instance."""
    kinds = F.create_map(*[F.lit(x) for pair in PROPERTY_KINDS.items() for x in pair])
    props = ents.withColumn("kind", F.element_at(kinds, F.col("entity"))).where(F.col("kind").isNotNull())
    k = F.col("kind")
    # Every kind gives a list of values. Lists and their texts are computed columns: inlined into each use,
    # they make plans that take seconds to optimise.
    given = F.when(k == "single", F.array(_arg(2))).when(k == "bounded", F.array(_arg(3), _arg(2))).otherwise(list_items(_arg(2)))
    texts = with_computed(with_computed(props, "_given", given), "_texts", F.transform("_given", value_text))
    first, second = F.get("_texts", F.lit(0)), F.get("_texts", F.lit(1))
    lower, upper = first["value"], second["value"]
    value = (F.when(k == "single", first["value"])
             .when(k == "bounded", F.when(lower.isNotNull() | upper.isNotNull(), F.concat(
                 F.coalesce(lower, F.lit("")), F.lit(" - "), F.coalesce(upper, F.lit("")))))
             .when(F.size("_texts") > 0, F.array_join("_texts.value", ", ")))
    out = texts.select(
        "object_id", F.col("express_id").alias("prop_id"), "kind", step_string(_arg(0)).alias("name"),
        value.alias("value"), F.when(k == "single", first["value_type"]).otherwise(F.lit("string")).alias("value_type"))
    return out.where(F.col("value").isNotNull())


def _named_psets(ents: DataFrame) -> DataFrame:
    """Property sets with a non-empty name and at least one property."""
    ps = ents.where(F.col("entity") == "IFCPROPERTYSET").select(
        "object_id", F.col("express_id").alias("pset_id"), step_string(_arg(2)).alias("set_name"),
        ref_list(_arg(4)).alias("props"))
    return ps.where((F.coalesce(F.col("set_name"), F.lit("")) != "") & (F.coalesce(F.size("props"), F.lit(0)) > 0))


def _rel_members(ents: DataFrame, rel: str, members_arg: int, target_arg: int) -> DataFrame:
    """(object_id, rel_id, element_id, target_id) of a relationship listing members."""
    r = ents.where(F.col("entity") == rel)
    return r.select("object_id", F.col("express_id").alias("rel_id"),
                    F.explode(ref_list(F.get("args", F.lit(members_arg)))).alias("element_id"),
                    ref_id(F.get("args", F.lit(target_arg))).alias("target_id"))


def elements(ents: DataFrame) -> DataFrame:
    """Registered elements: members of type relations, or of relations to named, non-empty sets."""
    by_type = _rel_members(ents, "IFCRELDEFINESBYTYPE", 4, 5).select("object_id", "element_id")
    by_props = (_rel_members(ents, "IFCRELDEFINESBYPROPERTIES", 4, 5)
                .join(_named_psets(ents).select("object_id", F.col("pset_id").alias("target_id")),
                      ["object_id", "target_id"], "left_semi")
                .select("object_id", "element_id"))
    ids = by_type.unionByName(by_props).distinct()
    inst = ents.select("object_id", F.col("express_id").alias("element_id"), "entity", _arg(0).alias("_id"))
    # A computed column, so that names are looked up for elements alone and not for every entity of a file.
    named = with_computed(ids.join(inst, ["object_id", "element_id"]), "category", category_name(F.col("entity")))
    return named.where(~F.col("category").isin(*EXCLUDED_CATEGORIES)).select(
        "object_id", F.col("element_id").alias("express_id"), step_string(F.col("_id")).alias("global_id"), "category")


def storey_levels(ents: DataFrame, elems: DataFrame) -> DataFrame:
    """Storey level per registered element: first containing storey's name, else its id, else 'No Level'."""
    storeys = ents.where(F.col("entity") == "IFCBUILDINGSTOREY").select(
        "object_id", F.col("express_id").alias("target_id"),
        F.coalesce(F.when(F.coalesce(step_string(_arg(2)), F.lit("")) != "", step_string(_arg(2))),
                   F.when(F.coalesce(step_string(_arg(0)), F.lit("")) != "", step_string(_arg(0))),
                   F.lit("No Level")).alias("_name"))
    contained = _rel_members(ents, "IFCRELCONTAINEDINSPATIALSTRUCTURE", 4, 5).join(
        storeys, ["object_id", "target_id"])
    first = contained.groupBy("object_id", "element_id").agg(F.min_by("_name", "rel_id").alias("level"))
    return (elems.select("object_id", "express_id")
            .join(first.withColumnRenamed("element_id", "express_id"), ["object_id", "express_id"], "left")
            .select("object_id", "express_id", F.coalesce("level", F.lit("No Level")).alias("level")))


def _set_properties(psets: DataFrame, values: DataFrame) -> DataFrame:
    """(object_id, pset_id, set_name, prop_ord, name, value, value_type) of property sets."""
    exploded = psets.select("object_id", "pset_id", "set_name", F.posexplode("props").alias("prop_ord", "prop_id"))
    return exploded.join(values.select("object_id", "prop_id", "name", "value", "value_type"),
                         ["object_id", "prop_id"]).drop("prop_id")


def type_properties(ents: DataFrame, elems: DataFrame, values: DataFrame) -> DataFrame:
    """Property values elements inherit from their type object's property sets."""
    rels = _rel_members(ents, "IFCRELDEFINESBYTYPE", 4, 5).withColumnRenamed("target_id", "type_id")
    types = ents.select("object_id", F.col("express_id").alias("type_id"),
                        F.when(F.col("n_args") > 5, ref_list(_arg(5))).alias("_sets")).join(
        rels.select("object_id", "type_id").distinct(), ["object_id", "type_id"], "left_semi")
    sets = types.select("object_id", "type_id", F.posexplode("_sets").alias("set_ord", "pset_id"))
    psets = ents.where(F.col("entity") == "IFCPROPERTYSET").select(
        "object_id", F.col("express_id").alias("pset_id"), step_string(_arg(2)).alias("set_name"), ref_list(_arg(4)).alias("props"))
    set_props = _set_properties(psets, values)
    per_type = sets.join(set_props, ["object_id", "pset_id"])
    members = rels.join(elems.select("object_id", F.col("express_id").alias("element_id"), "global_id"),
                        ["object_id", "element_id"])
    out = members.join(per_type, ["object_id", "type_id"])
    return out.select("object_id", "element_id", "global_id", "type_id", F.col("set_ord").cast("int"), "set_name",
                      F.col("prop_ord").cast("int"), "name", "value", "value_type")


def instance_properties(ents: DataFrame, elems: DataFrame, values: DataFrame) -> DataFrame:
    """Property values attached to element instances through named, non-empty property sets."""
    set_props = _set_properties(_named_psets(ents), values)
    rels = _rel_members(ents, "IFCRELDEFINESBYPROPERTIES", 4, 5).withColumnRenamed("target_id", "pset_id")
    members = rels.join(elems.select("object_id", F.col("express_id").alias("element_id"), "global_id"),
                        ["object_id", "element_id"])
    out = members.join(set_props, ["object_id", "pset_id"])
    return out.select("object_id", "element_id", "global_id", "rel_id", "set_name",
                      F.col("prop_ord").cast("int"), "name", "value", "value_type")


def _prec(phase: int, a, b) -> Column:
    """Override precedence: phase (base, type, instance), then the order inside the phase."""
    lit = lambda x: x if isinstance(x, Column) else F.lit(x)
    return F.struct(F.lit(phase).alias("phase"), lit(a).cast("bigint").alias("a"),
                    lit(b).cast("bigint").alias("b")).alias("_p")


def is_empty(v: Column, t: Column) -> Column:
    """Whether a winning value removes its name: nothing, an empty text, false or 0."""
    return v.isNull() | (v == "") | ((t == "boolean") & (v == "false")) | ((t == "number") & (v.try_cast("double") == 0))


def resolved_properties(elems: DataFrame, levels: DataFrame, type_props: DataFrame,
                        inst_props: DataFrame) -> DataFrame:
    """Final properties per element: base, then type, then instance values by name; falsy dropped."""
    el = (elems.where(F.coalesce(F.col("global_id"), F.lit("")) != "")
          .join(levels, ["object_id", "express_id"])
          .withColumnRenamed("express_id", "element_id"))
    base = el.select("object_id", "element_id", "global_id", F.inline(F.array(
        F.struct(F.lit("category").alias("name"), F.col("category").alias("value"),
                 F.lit("string").alias("value_type"), _prec(0, 0, 0)),
        F.struct(F.lit("level").alias("name"), F.col("level").alias("value"),
                 F.lit("string").alias("value_type"), _prec(0, 0, 1)))))
    ids = el.select("object_id", "element_id")
    tp = type_props.join(ids, ["object_id", "element_id"], "left_semi").select(
        "object_id", "element_id", "global_id", "name", "value", "value_type",
        _prec(1, F.col("set_ord"), F.col("prop_ord")))
    ip = inst_props.join(ids, ["object_id", "element_id"], "left_semi").select(
        "object_id", "element_id", "global_id", "name", "value", "value_type",
        _prec(2, F.col("rel_id"), F.col("prop_ord")))
    cands = base.unionByName(tp).unionByName(ip)
    win = cands.groupBy("object_id", "element_id", "global_id", "name").agg(
        F.max_by(F.struct("value", "value_type"), "_p").alias("_w"))
    v, t = F.col("_w.value"), F.col("_w.value_type")
    return win.where(~is_empty(v, t)).select("object_id", "global_id", F.col("name").alias("param_name"),
                                    v.alias("value"), t.alias("value_type"))


def model_element_ids(ents: DataFrame) -> DataFrame:
    """Distinct GlobalIds per model of instances in any property relation, minus excluded classes."""
    members = _rel_members(ents, "IFCRELDEFINESBYPROPERTIES", 4, 5).select("object_id", "element_id")
    inst = ents.select("object_id", F.col("express_id").alias("element_id"),
                       category_name(F.col("entity")).alias("category"),
                       step_string(_arg(0)).alias("global_id"))
    out = members.join(inst, ["object_id", "element_id"]).where(
        ~F.col("category").isin(*EXCLUDED_CATEGORIES) & (F.coalesce(F.col("global_id"), F.lit("")) != ""))
    return out.select("object_id", "global_id").distinct()


def property_trace(ents: DataFrame, values: DataFrame) -> DataFrame:
    """One row per property that a relation attaches to an element, with what becomes of it.

    ``outcome``: 'kept', or the first reason why the property is missing from the element's final set. Sets are
    joined with their properties before they meet the elements; a window covers one name of one element.
    """
    last = lambda df, key, order: df.groupBy("object_id", *key).agg(F.max(order).alias(order))
    props = ents.select("object_id", F.col("express_id").alias("prop_id"), step_string(_arg(0)).alias("name"))
    sets = ents.where(F.col("entity") == "IFCPROPERTYSET").select(
        "object_id", F.col("express_id").alias("set_id"), (F.coalesce(step_string(_arg(2)), F.lit("")) != "").alias("_named"), ref_list(_arg(4)).alias("_props"))
    listed = last(sets.select("object_id", "set_id", "_named", F.posexplode("_props").alias("_prop_ord", "prop_id")), ["set_id", "_named", "prop_id"], "_prop_ord")
    listed = listed.join(props, ["object_id", "prop_id"], "left").join(
        values.select("object_id", "prop_id", "value", "value_type"), ["object_id", "prop_id"], "left")

    direct = _rel_members(ents, "IFCRELDEFINESBYPROPERTIES", 4, 5).distinct().withColumnRenamed("target_id", "set_id").select(
        "*", F.lit(2).alias("_phase"), F.col("rel_id").alias("_set_ord"))
    types = ents.select("object_id", F.col("express_id").alias("target_id"), F.posexplode(ref_list(_arg(5))).alias("_set_ord", "set_id"))
    by_type = _rel_members(ents, "IFCRELDEFINESBYTYPE", 4, 5).distinct().join(
        last(types, ["target_id", "set_id"], "_set_ord"), ["object_id", "target_id"]).drop("target_id").withColumn("_phase", F.lit(1))
    owners = ents.select("object_id", F.col("express_id").alias("element_id"), step_string(_arg(0)).alias("global_id"),
                         category_name(F.col("entity")).isin(*EXCLUDED_CATEGORIES).alias("_excluded"))
    attached = direct.unionByName(by_type).join(owners, ["object_id", "element_id"], "left").join(listed, ["object_id", "set_id"])

    unused = (F.when(F.col("_excluded"), "excluded category")
              .when(F.coalesce("global_id", F.lit("")) == "", "no global id")
              .when((F.col("_phase") == 2) & ~F.col("_named"), "unnamed set")
              .when(F.col("value").isNull(), "no value"))
    rivals = Window.partitionBy("object_id", "element_id", "name").orderBy(
        F.col("_unused").isNull().desc(), *[F.desc(c) for c in ("_phase", "_set_ord", "_prop_ord", "rel_id", "set_id", "prop_id")])
    outcome = (F.when(F.col("_unused").isNotNull(), F.col("_unused")).when(F.col("_place") > 1, "overridden")
               .when(is_empty(F.col("value"), F.col("value_type")), "empty value").otherwise("kept"))
    return attached.withColumn("_unused", unused).withColumn("_place", F.row_number().over(rivals)).select(
        "object_id", "element_id", "rel_id", "set_id", "prop_id", "global_id", "name", outcome.alias("outcome"))


def spatial_members(ents: DataFrame, nodes: DataFrame) -> DataFrame:
    """Distinct global ids of each node and of all that lies below it: object_id, express_id (of the node), id.

    Follows decomposition and containment one level at a time; what a node already holds is not followed again.
    """
    parts = _rel_members(ents, "IFCRELAGGREGATES", 5, 4).select("object_id", F.col("target_id").alias("_at"), F.col("element_id").alias("_below"))
    contained = _rel_members(ents, "IFCRELCONTAINEDINSPATIALSTRUCTURE", 4, 5).select(
        "object_id", F.col("target_id").alias("_at"), F.col("element_id").alias("_below"))
    edges = materialize(parts.unionByName(contained).distinct(), "spatial_edges")
    level = nodes.select("object_id", "express_id", F.col("express_id").alias("_at"))
    held = level
    while not level.isEmpty():
        below = level.join(edges, ["object_id", "_at"]).select("object_id", "express_id", F.col("_below").alias("_at")).distinct()
        level = materialize(below.join(held, ["object_id", "express_id", "_at"], "left_anti"), "spatial_level")
        held = held.unionByName(level)
    ids = ents.select("object_id", F.col("express_id").alias("_at"), step_string(_arg(0)).alias("id")).where("id != ''")
    return held.join(ids, ["object_id", "_at"]).select("object_id", "express_id", "id").distinct()
