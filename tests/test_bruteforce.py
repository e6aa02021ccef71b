"""Jobs without expected-result SQL checked against brute-force versions over small inputs."""

from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from eavlake.plans import bags, guess, topics


def _pdf(df):
    return df.toPandas()


def test_value_corrections_brute_force(spark, sf_mid):
    rows = _pdf(topics.lca_items_to_eav(spark, sf_mid).join(
        topics.lca_envelopes(spark, sf_mid).select("topic_partition", "msg_offset", "kafka_ts"),
        ["topic_partition", "msg_offset"]))
    key = ["project", "filename", "timestamp", "id", "sequence", "param_name"]
    rows = rows.sort_values(key + ["kafka_ts", "topic_partition", "msg_offset", "item_pos"])
    want = {}
    for k, g in rows.groupby(key, sort=False, dropna=False):
        vals = list(zip(g.param_value_string, g.param_value_number))
        changes = [i for i in range(1, len(vals)) if vals[i] != vals[i - 1]]
        if changes:
            want[k] = (len(changes), vals[changes[-1] - 1], vals[-1])
    got = {tuple(r[c] for c in key): (r.changes, (r.previous_string, r.previous_number),
                                      (r.current_string, r.current_number))
           for r in topics.value_corrections(spark, sf_mid).collect()}
    assert {k: v for k, v in got.items()} == {tuple(pd.Timestamp(x).to_pydatetime() if isinstance(x, pd.Timestamp)
                                                    else x for x in k): v for k, v in want.items()}


def test_element_lifecycle_brute_force(spark, sf_small):
    rows = _pdf(bags.property_bags_to_eav(spark, sf_small).select("project", "filename", "timestamp", "id")
                .distinct())
    latest = rows.groupby(["project", "filename"]).timestamp.max()
    got = {(r.project, r.filename, r.id): (r.versions, r.in_latest)
           for r in bags.element_lifecycle(spark, sf_small).collect()}
    for (p, f, i), g in rows.groupby(["project", "filename", "id"]):
        assert got[(p, f, i)] == (len(g), g.timestamp.max() == latest[(p, f)])
    assert len(got) == rows.groupby(["project", "filename", "id"]).ngroups


def test_totals_brute_force(spark, sf_small):
    mats = _pdf(topics.materials_last_wins(spark, sf_small).where("param_type = 'number'"))
    want = mats.groupby(["project", "filename", "timestamp", "param_name"]).param_value_number.agg(["sum", "count"])
    got = _pdf(topics.totals_over_time(spark, sf_small).where("source = 'lca'"))
    got = got.set_index(["project", "filename", "timestamp", "param_name"]).sort_index()
    want = want.sort_index()
    assert len(got) == len(want)
    assert (got.total.values == want["sum"].values).all() and (got.n_rows.values == want["count"].values).all()


def test_material_guess_quality(spark, sf_mid):
    out = guess.material_guess(spark, sf_mid).cache()
    hold = _pdf(out.where("holdout"))
    acc = (hold.predicted == hold.actual).mean()
    # Baseline: each category's most frequent training label (overall most frequent otherwise).
    layers = topics.materials_wide(spark, sf_mid).where("sequence = 0 and mat_kbob <> ''")
    from eavlake.plans.elements import elements_wide
    lab = _pdf(layers.join(elements_wide(spark, sf_mid).select("project", "filename", "timestamp", "id", "category"),
                           ["project", "filename", "timestamp", "id"], "left"))
    lab["holdout"] = lab.id.str.startswith("0")
    train = lab[~lab.holdout]
    overall = train.mat_kbob.value_counts().idxmax()
    per_cat = train.groupby("category", dropna=False).mat_kbob.agg(lambda s: s.value_counts().idxmax())
    test = lab[lab.holdout]
    base = test.apply(lambda r: per_cat.get(r.category, overall), axis=1)
    base_acc = (base == test.mat_kbob).mean()
    assert acc >= 0.5 and acc >= base_acc - 1e-9
    labels = set(train.mat_kbob)
    assert set(hold.predicted) <= labels
    assert out.where(~F.col("holdout")).where(F.col("actual").isNotNull()).count() == 0


def test_element_attribute_materials_brute_force(spark, sf_small):
    from eavlake.plans.elements import element_attribute_materials
    out = element_attribute_materials(spark, sf_small)
    assert out.count() == topics.materials_wide(spark, sf_small).count()
    props = _pdf(bags.property_bags_to_eav(spark, sf_small))
    key = ["project", "filename", "timestamp", "id"]
    want = {}
    for k, g in props.groupby(key):
        m = {}
        for r in g.itertuples():
            if r.param_value_string is not None:
                m[r.param_name] = r.param_value_string
            elif r.param_value_boolean is not None and not pd.isna(r.param_value_boolean):
                m[r.param_name] = "true" if r.param_value_boolean else "false"
            else:
                m[r.param_name] = str(r.param_value_number)
        want[tuple(pd.Timestamp(x).to_pydatetime() if isinstance(x, pd.Timestamp) else x for x in k)] = m
    for r in out.where("attributes is not null").collect():
        assert dict(r.attributes) == want[(r.project, r.filename, r.timestamp, r.id)]


def _py_key_instant(text):
    import datetime as dt
    import re
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})", text or "")
    if not m:
        return None
    base = dt.datetime.fromisoformat(m.group(1) + ("+00:00" if m.group(3) == "Z" else m.group(3)))
    micros = int((m.group(2) or ".0")[1:].ljust(6, "0")[:6])
    epoch = int(base.timestamp()) * 1_000_000 + micros + 50_000
    epoch -= epoch % 100_000
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=epoch)


def _py_bag_rows(bags):
    import json
    from decimal import ROUND_HALF_UP

    import numpy as np
    best = {}
    for b in bags.itertuples():
        if not b.global_id:
            continue
        try:
            props = json.loads(b.properties) if b.properties is not None else None
        except ValueError:
            continue
        ts = _py_key_instant(b.timestamp)
        if not isinstance(props, dict) or not props or ts is None:
            continue
        for pos, (name, v) in enumerate(props.items()):
            if name == "" or v is None or v is False or v == "" or (not isinstance(v, bool) and v == 0):
                continue
            if isinstance(v, bool):
                row = (None, None, True, "boolean")
            elif isinstance(v, (int, float)):
                narrowed = Decimal(repr(float(np.float32(v)))).quantize(Decimal("0.01"), ROUND_HALF_UP)
                row = (None, narrowed, None, "number")
            elif isinstance(v, str):
                row = (v, None, None, "string")
            else:
                row = (json.dumps(v, separators=(",", ":"), ensure_ascii=False), None, None, "string")
            key = (b.project, b.filename, ts, b.global_id, name)
            order = (b.bag_id, b.express_id, pos)
            if key not in best or order > best[key][0]:
                best[key] = (order, row)
    return {k: v[1] for k, v in best.items()}


def test_property_bags_to_eav_matches_python_rules(spark, sf_mid):
    import os
    bags = pd.read_parquet(os.path.join(sf_mid, "property_bags.parquet"))
    want = _py_bag_rows(bags)
    got = {}
    for r in bags_to_eav_rows(spark, sf_mid):
        got[(r.project, r.filename, r.timestamp, r.id, r.param_name)] = (
            r.param_value_string, r.param_value_number, r.param_value_boolean, r.param_type)
    assert len(got) == len(want)
    diff = [k for k in want if got.get(k) != want[k]]
    assert not diff, [(k, got.get(k), want[k]) for k in diff[:5]]


def bags_to_eav_rows(spark, sf_dir):
    return bags.property_bags_to_eav(spark, sf_dir).collect()


FLOAT32_OVERFLOW = 3.4028235677973366e38


def _py_envelope(payload, number_fields, string_item_fields, int_item_fields):
    """(reason, project, filename, timestamp_text, n_items) of one payload by the validation rules."""
    import json
    try:
        doc = json.loads(payload)
    except ValueError:
        return ("parse error", None, None, None, None)
    if not isinstance(doc, dict):
        return ("parse error", None, None, None, None)
    env = {k.lower(): v for k, v in doc.items()}
    data = env.get("data")
    ok = all(env.get(f) is None or isinstance(env.get(f), str) for f in ("project", "filename", "timestamp"))
    ok = ok and (data is None or isinstance(data, list))
    for it in data or []:
        if not isinstance(it, dict):
            ok = False
            break
        it = {k.lower(): v for k, v in it.items()}
        for f in string_item_fields:
            ok = ok and (it.get(f) is None or isinstance(it.get(f), str))
        for f in int_item_fields:
            ok = ok and (it.get(f) is None or (isinstance(it.get(f), int) and not isinstance(it.get(f), bool)))
        for f in number_fields:
            v = it.get(f)
            ok = ok and (v is None or (isinstance(v, (int, float)) and not isinstance(v, bool)
                                       and abs(v) < FLOAT32_OVERFLOW))
    if not ok:
        return ("parse error", None, None, None, None)
    p, f, t = env.get("project"), env.get("filename"), env.get("timestamp")
    n = len(data) if data is not None else None
    if not p:
        reason = "missing project field"
    elif not f:
        reason = "missing filename field"
    elif not t:
        reason = "missing timestamp field"
    elif not data:
        reason = "empty data field"
    elif _py_key_instant(t) is None:
        reason = "invalid timestamp"
    elif len(p) > 255 or len(f) > 255 or any(len({k.lower(): v for k, v in it.items()}.get("id") or "") > 255
                                             for it in data):
        reason = "key too long"
    else:
        reason = None
    return (reason, p, f, t, n)


def _check_envelopes(spark, sf_dir, table, job, number_fields, string_fields, int_fields):
    import os
    raw = pd.read_parquet(os.path.join(sf_dir, f"{table}.parquet"))
    raw = raw[raw.payload.notna() & (raw.payload != "")].drop_duplicates(["topic_partition", "msg_offset"])
    want = {(r.topic_partition, r.msg_offset): _py_envelope(r.payload, number_fields, string_fields, int_fields)
            for r in raw.itertuples()}
    got = {(r.topic_partition, r.msg_offset): (r.reason, r.project, r.filename, r.timestamp_text, r.n_items)
           for r in job(spark, sf_dir).collect()}
    assert got == want


def test_lca_envelopes_match_python_rules(spark, sf_mid):
    numbers = ["gwp_absolute", "gwp_relative", "penr_absolute", "penr_relative", "ubp_absolute", "ubp_relative"]
    _check_envelopes(spark, sf_mid, "lca_messages", topics.lca_envelopes, numbers, ["id", "mat_kbob"], ["sequence"])


def test_cost_envelopes_match_python_rules(spark, sf_mid):
    _check_envelopes(spark, sf_mid, "cost_messages", topics.cost_envelopes, ["cost", "cost_unit"], ["id"], [])


def test_materials_wide_matches_python_rules(spark, sf_mid):
    import json
    import os
    from decimal import ROUND_HALF_UP

    import numpy as np
    numbers = ["gwp_absolute", "gwp_relative", "penr_absolute", "penr_relative", "ubp_absolute", "ubp_relative"]
    raw = pd.read_parquet(os.path.join(sf_mid, "lca_messages.parquet"))
    raw = raw[raw.payload.notna() & (raw.payload != "")]
    six = Decimal("0.000001")
    best = {}
    for r in raw.itertuples():
        if _py_envelope(r.payload, numbers, ["id", "mat_kbob"], ["sequence"])[0] is not None:
            continue
        doc = {k.lower(): v for k, v in json.loads(r.payload).items()}
        ts = _py_key_instant(doc["timestamp"])
        for pos, item in enumerate(doc["data"]):
            it = {k.lower(): v for k, v in item.items()}
            key = (doc["project"], doc["filename"], ts, it.get("id") or "", it.get("sequence") or 0)
            vals = (it.get("mat_kbob") or "",) + tuple(
                Decimal(repr(float(np.float32(it.get(n) or 0.0)))).quantize(six, ROUND_HALF_UP) for n in numbers)
            order = (pd.Timestamp(r.kafka_ts).value, r.topic_partition, r.msg_offset, pos)
            if key not in best or order > best[key][0]:
                best[key] = (order, vals)
    want = {k: v[1] for k, v in best.items()}
    got = {(r.project, r.filename, r.timestamp, r.id, r.sequence): (r.mat_kbob,) + tuple(r[n] for n in numbers)
           for r in topics.materials_wide(spark, sf_mid).collect()}
    assert len(got) == len(want)
    diff = [k for k in want if got.get(k) != want[k]]
    assert not diff, [(k, got.get(k), want[k]) for k in diff[:3]]
