"""Report jobs against pandas versions computed from their (separately checked) EAV inputs."""

import pandas as pd

from eavlake.plans import bags, elements, storage, topics

KEY = ["project", "filename", "timestamp", "id"]


def _pdf(df):
    return df.toPandas()


def _norm(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT else v


def test_elements_wide_is_the_pivot_of_its_inputs(spark, sf_small):
    inc = _pdf(bags.include_filter(spark, sf_small))
    cost = _pdf(topics.costs_last_wins(spark, sf_small))
    want = {}
    for r in inc.itertuples():
        row = want.setdefault(tuple(getattr(r, k) for k in KEY), {})
        if r.param_name == "LoadBearing":
            row["LoadBearing"] = _norm(r.param_value_boolean)
        else:
            row[r.param_name] = _norm(r.param_value_string)
    for r in cost.itertuples():
        want.setdefault(tuple(getattr(r, k) for k in KEY), {})[r.param_name] = r.param_value_number
    cols = ["category", "level", "Name", "Reference", "eBKP", "FireRating", "LoadBearing", "cost", "cost_unit"]
    got = {}
    for r in _pdf(elements.elements_wide(spark, sf_small)).itertuples():
        got[tuple(getattr(r, k) for k in KEY)] = {c: _norm(getattr(r, c)) for c in cols}
    want = {k: {c: v.get(c) for c in cols} for k, v in want.items()}
    assert got == want


def test_version_diff_brute_force(spark, sf_small):
    rows = _pdf(bags.property_bags_to_eav(spark, sf_small))
    cells = ["param_name", "param_type", "param_value_string", "param_value_number", "param_value_boolean",
             "param_value_date"]
    state = {}
    for k, g in rows.groupby(KEY):
        state[k] = frozenset(tuple(str(_norm(x)) for x in t) for t in g[cells].itertuples(index=False))
    want = {}
    for (p, f), g in rows.groupby(["project", "filename"]):
        versions = sorted(g.timestamp.unique())
        for prev, cur in zip(versions, versions[1:]):
            a = {k[3]: v for k, v in state.items() if k[:3] == (p, f, prev)}
            b = {k[3]: v for k, v in state.items() if k[:3] == (p, f, cur)}
            want[(p, f, pd.Timestamp(cur))] = (pd.Timestamp(prev), len(b.keys() - a.keys()), len(a.keys() - b.keys()),
                                               sum(a[i] != b[i] for i in a.keys() & b.keys()),
                                               sum(a[i] == b[i] for i in a.keys() & b.keys()))
    got = {(r.project, r.filename, pd.Timestamp(r.timestamp)): (pd.Timestamp(r.prev_ts), r.added, r.removed,
                                                                r.changed, r.unchanged)
           for r in bags.version_diff(spark, sf_small).collect()}
    assert got == want


def test_id_coverage_brute_force(spark, sf_small):
    import os
    from test_bruteforce import _py_key_instant
    raw = pd.read_parquet(os.path.join(sf_small, "property_bags.parquet"))
    model = {(r.project, r.filename, pd.Timestamp(_py_key_instant(r.timestamp)), r.global_id)
             for r in raw.itertuples() if r.global_id and _py_key_instant(r.timestamp) is not None}
    lca = {(r.project, r.filename, pd.Timestamp(r.timestamp), r.id)
           for r in _pdf(topics.materials_wide(spark, sf_small)).itertuples()}
    cost = {(r.project, r.filename, pd.Timestamp(r.timestamp), r.id)
            for r in _pdf(topics.costs_last_wins(spark, sf_small)).itertuples()}
    versions = {k[:3] for k in model | lca | cost}
    want = {}
    for v in versions:
        m = {k for k in model if k[:3] == v}
        la = {k for k in lca if k[:3] == v}
        c = {k for k in cost if k[:3] == v}
        want[v] = (len(m), len(m - la), len(m - c), len(la - m), len(c - m))
    got = {(r.project, r.filename, pd.Timestamp(r.timestamp)): (r.model_ids, r.model_without_lca,
                                                                r.model_without_cost, r.lca_unknown, r.cost_unknown)
           for r in elements.id_coverage(spark, sf_small).collect()}
    assert got == want


def _latest(df):
    latest = df.groupby(["project", "filename"]).timestamp.transform("max")
    return df[df.timestamp == latest]


def test_fire_rating_audit_brute_force(spark, sf_small):
    rows = _latest(_pdf(bags.property_bags_to_eav(spark, sf_small)))
    want = set()
    for k, g in rows.groupby(KEY):
        names = dict(zip(g.param_name, g.itertuples()))
        lb = names.get("LoadBearing")
        if lb is not None and lb.param_value_boolean is True and "FireRating" not in names:
            cat = names["category"].param_value_string if "category" in names else None
            lev = names["level"].param_value_string if "level" in names else None
            want.add(tuple(k) + (cat, lev))
    got = {tuple(r) for r in bags.fire_rating_audit(spark, sf_small).toPandas().itertuples(index=False)}
    assert {tuple(pd.Timestamp(x) if i == 2 else x for i, x in enumerate(t)) for t in got} == \
        {tuple(pd.Timestamp(x) if i == 2 else x for i, x in enumerate(t)) for t in want}


def test_gwp_by_category_brute_force(spark, sf_small):
    layers = _latest(_pdf(topics.materials_wide(spark, sf_small)))
    cats = _pdf(elements.elements_wide(spark, sf_small))[KEY + ["category"]]
    j = layers.merge(cats, on=KEY, how="left")
    want = {}
    for (p, c), g in j.groupby(["project", "category"], dropna=False):
        want[(p, None if pd.isna(c) else c)] = (g[["filename", "id"]].drop_duplicates().shape[0], len(g),
                                               sum(g.gwp_absolute))
    got = {(r.project, r.category): (r.elements, r.layers, r.gwp_absolute)
           for r in elements.gwp_by_category(spark, sf_small).collect()}
    assert got == want


def test_project_overview_brute_force(spark, sf_small):
    b = _pdf(bags.property_bags_to_eav(spark, sf_small))
    m = _pdf(topics.materials_wide(spark, sf_small))
    c = _pdf(topics.costs_last_wins(spark, sf_small))
    c = c[c.param_name == "cost"]
    want = {}
    for p in set(b.project) | set(m.project) | set(c.project):
        bp, mp, cp = b[b.project == p], m[m.project == p], c[c.project == p]
        files = set(bp.filename) | set(mp.filename) | set(cp.filename)
        versions = set(zip(bp.filename, bp.timestamp)) | set(zip(mp.filename, mp.timestamp)) | \
            set(zip(cp.filename, cp.timestamp))
        gwp = sum(_latest(mp).gwp_absolute) if len(mp) else None
        cost = sum(_latest(cp).param_value_number) if len(cp) else None
        want[p] = (len(files), len(versions), bp[KEY].drop_duplicates().shape[0], len(mp), gwp, cost)
    got = {r.project: (r.files, r.versions, r.elements, r.layers, r.gwp_latest, r.cost_latest)
           for r in elements.project_overview(spark, sf_small).collect()}
    assert got == want


def test_in_batch_duplicates_brute_force(spark, sf_small):
    rows = _pdf(topics.lca_items_to_eav(spark, sf_small))
    key = ["topic_partition", "msg_offset", "project", "filename", "timestamp", "id", "sequence", "param_name"]
    vals = ["param_value_string", "param_value_number", "param_value_boolean", "param_value_date", "param_type"]
    want = {}
    for k, g in rows.groupby(key, dropna=False):
        if len(g) >= 2:
            want[k] = (len(g), len({tuple(str(x) for x in t) for t in g[vals].itertuples(index=False)}) > 1)
    got = {tuple(getattr(r, c) for c in key): (r.n, r.differing)
           for r in topics.in_batch_duplicates(spark, sf_small).toPandas().itertuples()}
    assert got == want


def test_cost_outliers_brute_force(spark, sf_mid):
    import numpy as np
    wide = _pdf(elements.elements_wide(spark, sf_mid))
    wide = wide[wide.cost.notna() & wide.category.notna()]
    want = {}
    for _, g in wide.groupby(["project", "filename", "timestamp", "category"]):
        if len(g) < 5:
            continue
        cost = g.cost.astype(float).to_numpy()
        m = float(np.median(cost))
        mad = float(np.median(np.abs(cost - m)))
        if mad <= 0:
            continue
        for r, c in zip(g.itertuples(), cost):
            score = 0.6745 * (c - m) / mad
            if abs(score) > 3.5:
                want[(r.project, r.filename, pd.Timestamp(r.timestamp), r.id)] = score
    got = {(r.project, r.filename, pd.Timestamp(r.timestamp), r.id): r.score
           for r in elements.cost_outliers(spark, sf_mid).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 * max(1.0, abs(want[k])) for k in want)


def test_key_spelling_clashes_brute_force(spark, sf_small):
    import os
    env = pd.concat([_pdf(topics.lca_envelopes(spark, sf_small).where("reason is null")),
                     _pdf(topics.cost_envelopes(spark, sf_small).where("reason is null"))])
    b = pd.read_parquet(os.path.join(sf_small, "property_bags.parquet"))
    u = pd.read_parquet(os.path.join(sf_small, "upload_requests.parquet")).rename(
        columns={"project_name": "project", "file_name": "filename"})
    want = {}
    for field in ("project", "filename"):
        names = pd.concat([env[field], b[field], u[field]]).dropna()
        for folded, g in names.groupby(names.str.rstrip(" ").str.lower()):
            spellings = sorted(set(g), key=lambda s: s.encode("utf-8"))
            if len(spellings) >= 2:
                want[(field, folded)] = (spellings, len(g))
    got = {(r.field, r.folded): (list(r.spellings), r.rows)
           for r in storage.key_spelling_clashes(spark, sf_small).collect()}
    assert got == want
