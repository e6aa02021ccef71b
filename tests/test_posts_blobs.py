import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F
from eavlake.operators.posts import ELEMENTS, MATERIALS, post_validation
from eavlake.operators.stats import exact_median
from eavlake.plans.storage import posts_current

POSTS = "post_id bigint, received_at timestamp, route string, body string"
T0 = dt.datetime(2025, 5, 8)
# Made-up EAV bodies for the tests.
ROW = '{"project":"p","filename":"f","timestamp":"2025-05-07T16:46:06.999Z","id":"a","param_name":"x",' \
      '"param_value_number":1.005,"param_type":"number"}'
MROW = '{"project":"p","filename":"f","timestamp":"2025-05-07T16:46:06Z","id":"a","sequence":1,' \
       '"param_name":"mat_kbob","param_value_string":"Beton","param_type":"string"}'


def _posts(spark, rows):
    return spark.createDataFrame(rows, POSTS)


def test_post_verdicts(spark):
    bad_ts = ROW.replace("2025-05-07T16:46:06.999Z", "2025-05-07")
    long_id = ROW.replace('"id":"a"', '"id":"' + "a" * 256 + '"')
    num_as_text = ROW.replace("1.005", '"1.005"')
    posts = _posts(spark, [
        (1, T0, ELEMENTS, f"[{ROW},{ROW}]"), (2, T0, ELEMENTS, "[]"), (3, T0, ELEMENTS, "null"),
        (4, T0, ELEMENTS, f"[{ROW}"), (5, T0, ELEMENTS, f"[{bad_ts}]"), (6, T0, ELEMENTS, f"[{long_id}]"),
        (7, T0, ELEMENTS, f"[{num_as_text}]"), (8, T0, MATERIALS, f"[{MROW.replace('1,', '0.5,')}]"),
        (9, T0, MATERIALS, f"[{MROW}]"), (10, T0, ELEMENTS, '[{"ID":"a","Project":5}]'),
        (11, T0, ELEMENTS, f'[{ROW}], "x":1'), (12, T0, ELEMENTS, f"[{ROW}] [{ROW}]"), (13, T0, ELEMENTS, ROW),
        (14, T0, ELEMENTS, f'[{ROW[:-1]},"meta":{{"id":5}}}}]'), (15, T0, ELEMENTS, f'[{ROW}]],"x":[[1]'), (16, T0, ELEMENTS, f"[{ROW},5]")])
    got = {r.post_id: (r.n_rows, r.dup_keys, r.reason) for r in post_validation(posts).collect()}
    assert got == {1: (2, 1, None), 2: (0, 0, None), 3: (0, 0, None), 4: (None, None, "parse error"),
                   5: (1, None, "invalid timestamp"), 6: (1, None, "key too long"),
                   7: (None, None, "parse error"), 8: (None, None, "parse error"), 9: (1, 0, None),
                   14: (1, 0, None), **{i: (None, None, "parse error") for i in (10, 11, 12, 13, 15, 16)}}


def test_posted_rows_resolve_by_arrival(spark):
    newer = ROW.replace('"param_value_number":1.005', '"param_value_string":"s"').replace('"number"', '"string"')
    posts = _posts(spark, [(1, T0, ELEMENTS, f"[{ROW}]"), (2, T0 + dt.timedelta(hours=1), ELEMENTS, f"[{newer}]"),
                           (3, T0, ELEMENTS, f"[{ROW}]")])
    rows = posts_current(posts, ELEMENTS).collect()
    assert len(rows) == 1
    assert rows[0].param_value_string == "s" and rows[0].param_value_number is None
    assert rows[0].timestamp == dt.datetime(2025, 5, 7, 16, 46, 7)
    only_first = posts_current(posts.where("post_id = 1"), ELEMENTS).first()
    assert only_first.param_value_number == Decimal("1.00")  # float32(1.005) is just below 1.005


def test_exact_median_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [("hot", float(rnd.randint(0, 40))) for _ in range(2001)] + \
           [(f"g{i % 9}", rnd.random()) for i in range(300)] + [("one", 2.0), ("two", 1.0), ("two", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    want = {r.g: r.m for r in df.groupBy("g").agg(F.median("v").alias("m")).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[g] - want[g]) < 1e-12 for g in want)
