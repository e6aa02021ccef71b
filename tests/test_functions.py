import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from eavlake.functions.numbers import js_number_text, narrow_float32, to_decimal
from eavlake.functions.timestamps import format_rfc3339_millis, is_rfc3339, key_instant


def _rows(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_rfc3339_validity(spark):
    texts = ["2025-05-07T16:46:06Z", "2025-05-07T16:46:06.999Z", "2025-05-07T16:46:06.123456789+01:00",
             "2025-05-07", "07.05.2025", "2025-05-07 16:46:06Z", "", "2025-05-07t16:46:06z", None]
    assert _rows(spark, texts, is_rfc3339) == [True, True, True, False, False, False, False, False, False]


def test_key_instant_rounds_half_up_to_100ms(spark):
    texts = ["2025-05-07T16:46:06.999Z", "2025-05-07T16:46:06.049999Z", "2025-05-07T16:46:06.05Z",
             "2025-05-07T18:46:06.5+02:00", "2025-05-07"]
    got = _rows(spark, texts, key_instant)
    assert got[0] == dt.datetime(2025, 5, 7, 16, 46, 7)
    assert got[1] == dt.datetime(2025, 5, 7, 16, 46, 6)
    assert got[2] == dt.datetime(2025, 5, 7, 16, 46, 6, 100000)
    assert got[3] == dt.datetime(2025, 5, 7, 16, 46, 6, 500000)
    assert got[4] is None


def test_float32_narrowing_and_scales(spark):
    df = spark.createDataFrame([(123456.785,), (0.1,), (0.0078125,)], "x double")
    got = df.select(to_decimal("x", 2), to_decimal("x", 6), narrow_float32("x")).collect()
    assert got[0][0] == Decimal("123456.78")
    assert got[1][1] == Decimal("0.100000")
    assert got[2][1] == Decimal("0.007813")
    assert got[1][2] != 0.1  # float32 0.1 is not the double 0.1


def test_js_number_text(spark):
    df = spark.createDataFrame([(3.0,), (2.5,), (12345678.25,), (0.0001,), (-0.0,), (-3.0,), (None,)], "x double")
    assert [r[0] for r in df.select(js_number_text("x")).collect()] == \
        ["3", "2.5", "12345678.25", "0.0001", "0", "-3", None]


def test_rfc3339_formatting_is_utc(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 5, 7, 16, 46, 7, 500000),)], "ts timestamp")
    assert df.select(format_rfc3339_millis("ts")).first()[0] == "2025-05-07T16:46:07.500Z"


def test_number_text_has_all_digits_and_no_exponent(spark):
    cases = {1.5e-20: "0.000000000000000000015", 2.34567891e-12: "0.00000000000234567891", 1e22: "10000000000000000000000", -1.25e7: "-12500000",
             12345678.5: "12345678.5", 3.0: "3", 0.0: "0", -0.0: "0", 100.0: "100", 0.001: "0.001", 1.2e-4: "0.00012", -4.5e-5: "-0.000045"}
    rows = spark.createDataFrame([(k,) for k in cases], "x double").select("x", js_number_text("x").alias("t")).collect()
    assert [r.t for r in rows] == list(cases.values())
