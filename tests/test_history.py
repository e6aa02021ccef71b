"""Reports over time and over whole models, against plain Python over random small inputs."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from eavlake.operators.messages import LCA_NUMBER_FIELDS
from eavlake.plans import history, models, topics

ARRIVAL = "topic_partition int, msg_offset bigint, kafka_ts timestamp, item_pos int, project string, filename string, timestamp timestamp, id string"
NUMBERS = ", ".join(f"{n} decimal(18,6)" for n in LCA_NUMBER_FIELDS)
SINCE = dt.datetime(2025, 3, 10, 12)


def day(n):
    return dt.datetime(2025, 1, 5) + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def items():
    """Random arrivals: re-sent, corrected and late results, nulls, and files with the same elements."""
    rng = random.Random(5)
    rows = []
    for offset in range(400):
        version = day(rng.choice([0, 20, 40, 41, 90]))
        rows.append({"topic_partition": offset % 2, "msg_offset": offset, "kafka_ts": version + dt.timedelta(days=rng.choice([0, 0, 1, 30, 75])),
                     "item_pos": 0, "project": rng.choice("PQ"), "filename": rng.choice(["a", "b", "B "]), "timestamp": version,
                     "id": rng.choice(["", "e1", "e2", "e3", "E3"]), "sequence": rng.choice([0, 1]), "mat_kbob": rng.choice(["Holz", "Beton"]),
                     "value": rng.choice([None, D(-1), D(0), D(1), D(2), D(7)])})
    return rows


@pytest.fixture(scope="module")
def layers(spark, items):
    rows = [tuple(r[c] for c in list(r)[:10]) + (r["value"],) * len(LCA_NUMBER_FIELDS) for r in items]
    return spark.createDataFrame(rows, f"{ARRIVAL}, sequence int, mat_kbob string, {NUMBERS}").cache()


@pytest.fixture(scope="module")
def costs(spark, items):
    rows = [tuple(r[c] for c in list(r)[:8]) + (r["value"], D(1)) for r in items if r["filename"] != "b"]
    return spark.createDataFrame(rows, f"{ARRIVAL}, cost decimal(18,2), cost_unit decimal(18,2)").cache()


def latest(items, key, until=dt.datetime.max):
    """Last arrived item per key."""
    found = {}
    for r in sorted(items, key=lambda r: (r["kafka_ts"], r["topic_partition"], r["msg_offset"])):
        if r["kafka_ts"] <= until:
            found[tuple(r[c] for c in key)] = r
    return found


def newest_versions(found):
    newest = {}
    for project, filename, version, *_ in found:
        newest[project, filename] = max(version, newest.get((project, filename), version))
    return newest


def as_set(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def export(layers, costs):
    return topics.material_kinds_export(topics.latest_by_key(layers, topics.LAYER_KEY, topics.order_key(), topics.LAYER_VALUES),
                                        topics.latest_by_key(costs, topics.ELEMENT_VERSION_KEY, topics.order_key(), ["cost", "cost_unit"]))


def test_changes_bring_an_old_copy_up_to_date(layers, costs):
    now, known = export(layers, costs), f"kafka_ts <= timestamp'{SINCE}'"
    before = export(layers.where(known), costs.where(known))
    changes = history.changed_rows(layers, costs, SINCE).cache()
    key = lambda rows: {r[:7] for r in rows}
    old, new = as_set(before), as_set(now)
    assert as_set(changes.drop("change")) == new - old
    assert key(as_set(changes.where("change = 'insert'").drop("change"))) == key(new) - key(old)
    assert as_set(history.with_changes(before, changes).select(*now.columns)) == new
    assert history.changed_rows(layers, costs, dt.datetime(2030, 1, 1)).isEmpty()


def test_a_copy_is_brought_up_to_date_without_sorting_it_before_the_shuffle(spark, capsys):
    schema = ("kind string, project string, filename string, timestamp timestamp, id string, sequence int, param_name string, "
              "param_value_string string, param_value_number decimal(18,6), param_value_boolean boolean, param_value_date timestamp, param_type string")
    row = lambda i, value, sequence=None: ("element", "P", "a", day(1), i, sequence, "cost", None, value, None, None, "number")
    copy = spark.createDataFrame([row("x", D(1)), row(None, D(1)), row("x", D(1), 0), row("y", D(1))], schema)
    changes = spark.createDataFrame([row("x", D(2)), row(None, D(2)), row("y", None), row("z", D(2))], schema).withColumn("change", F.lit("update"))
    found = history.with_changes(copy, changes, 3)
    # Keys with nulls are keys like others, and a new null replaces an old value.
    assert sorted(map(str, found.collect())) == sorted(map(str, spark.createDataFrame(
        [row("x", D(2)), row(None, D(2)), row("x", D(1), 0), row("y", None), row("z", D(2))], schema).collect()))
    found.explain()
    assert "Aggregate" not in capsys.readouterr().out.rsplit("Exchange", 1)[1]


def test_values_hold_from_version_to_version(spark):
    rng = random.Random(2)
    rows = [("P", f, day(v), i, "Width", None, D(rng.choice([1, 2])), None, None, "number")
            for f in "ab" for v in range(12) for i in ("e1", "e2", "e3") if rng.random() < 0.8]
    schema = ("project string, filename string, timestamp timestamp, id string, param_name string, param_value_string string, "
              "param_value_number decimal(18,2), param_value_boolean boolean, param_value_date timestamp, param_type string")
    want = set()
    for f in "ab":
        versions = sorted({r[2] for r in rows if r[1] == f})
        for i in ("e1", "e2", "e3"):
            values = {r[2]: r[6] for r in rows if r[1] == f and r[3] == i}
            start = 0
            for n in range(1, len(versions) + 1):
                if n == len(versions) or values.get(versions[n]) != values.get(versions[start]):
                    if versions[start] in values:
                        want.add((f, i, versions[start], versions[n] if n < len(versions) else None, n - start, values[versions[start]]))
                    start = n
    periods = history.value_periods(spark.createDataFrame(rows, schema))
    assert as_set(periods.select("filename", "id", "valid_from", "valid_to", "versions", "param_value_number")) == want


def test_month_ends(items, layers, costs):
    def total(rows, key, project, end, until):
        found = {k: r for k, r in latest(rows, key, until).items() if k[0] == project and k[2] < end}
        newest = newest_versions(found)
        values = [r["value"] for k, r in found.items() if newest[k[:2]] == k[2] and r["value"] is not None]
        return len(newest), sum(values) if values else None

    want = set()
    with_cost = [r for r in items if r["filename"] != "b"]
    for project, month in {(r["project"], r["timestamp"].date().replace(day=1)) for r in items}:
        end = dt.datetime(month.year, month.month + 1, 1)
        just_before = end - dt.timedelta(microseconds=1)
        files, gwp = total(items, topics.LAYER_KEY, project, end, dt.datetime.max)
        want.add((project, month, files, gwp, total(items, topics.LAYER_KEY, project, end, just_before)[1],
                  total(with_cost, topics.ELEMENT_VERSION_KEY, project, end, dt.datetime.max)[1],
                  total(with_cost, topics.ELEMENT_VERSION_KEY, project, end, just_before)[1]))
    assert as_set(history.month_ends(layers, costs)) == want


@pytest.fixture(scope="module")
def newest(items, layers):
    """Layers of each file's newest version, as rows and as plain Python."""
    found = latest(items, topics.LAYER_KEY)
    versions = newest_versions(found)
    current = topics.latest_by_key(layers, topics.LAYER_KEY, topics.order_key(), topics.LAYER_VALUES)
    return topics.latest_version_rows(current).cache(), {k: r["value"] for k, r in found.items() if versions[k[:2]] == k[2]}


def test_largest_elements(newest):
    rows, values = newest
    elements = defaultdict(lambda: defaultdict(D))
    for (project, filename, version, name, _), value in values.items():
        elements[project, filename, version][name] += value or 0
    want = set()
    for file, sums in elements.items():
        ranked = sorted(((-v, name) for name, v in sums.items() if v > 0))
        total, running = -sum(v for v, _ in ranked), D(0)
        for rank, (v, name) in enumerate(ranked, 1):
            if running < D("0.8") * total:
                want.add((*file, name, rank, -v, running - v, total))
            running -= v
    assert want and as_set(models.largest_elements(rows, D("0.8"))) == want


def test_file_overlaps(newest):
    rows, values = newest
    files = defaultdict(lambda: defaultdict(list))
    for (project, filename, _, name, _), value in values.items():
        if name:
            files[project, filename][name] += [] if value is None else [value]
    want = set()
    for a in files:
        for b in files:
            shared = files[a].keys() & files[b].keys()
            if a < b and shared:
                gwp = [[v for name in shared for v in files[f][name]] for f in (a, b)]
                want.add((*a, *b, len(files[a]), len(files[b]), len(shared), len(shared) / min(len(files[a]), len(files[b])),
                          *[sum(g) if g else None for g in gwp]))
    assert want and as_set(models.file_overlaps(rows)) == want
