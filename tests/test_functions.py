"""Column functions against hand-picked values and plain-Python equivalents."""

import datetime
import math

from pyspark.sql import functions as F

from patrolstat.functions import (
    clean_digits,
    decimal_number,
    haversine_miles,
    haversine_python,
    parse_money,
    parse_report_date,
    time_band,
    time_band_python,
    whole_number,
)


def one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_whole_number(spark):
    vals = ["0005", " 5 ", "12:30", "830.5", "2400", "-5", "", None, "99999999999", "1e3"]
    assert one_col(spark, vals, whole_number) == [5, 5, None, None, 2400, -5, None, None, None, None]


def test_decimal_number(spark):
    vals = ["34.05", "0", "0.0", "-118.5", "NaN", "Infinity", "1e3", "abc", None, " 2. ", ".5"]
    assert one_col(spark, vals, decimal_number) == [34.05, 0.0, 0.0, -118.5, None, None, None, None, None, 2.0, 0.5]


def test_clean_digits_and_money(spark):
    zips = ["ZIP 90003", " 90001 ", "90001-1234", "total", None]
    assert one_col(spark, zips, clean_digits) == ["90003", "90001", "900011234", "", None]
    money = ["$52,806", "52,806", "$250,001+", "-$5,000", "---", None, "1.2.3", "$1,234,567"]
    assert one_col(spark, money, parse_money) == [52806.0, 52806.0, 250001.0, 5000.0, None, None, None, 1234567.0]


def test_parse_report_date(spark):
    vals = [
        "01/08/2020 12:00:00 AM", "01/08/2020 01:30:00 PM", "02/30/2016 12:00:00 AM",
        "2021-02-03T00:00:00.000", "2021-02-30T00:00:00.000", "2021-02-03", "2021-02-03 10:11:12",
        "2021", "n/a", None,
    ]
    got = one_col(spark, vals, parse_report_date)
    assert got == [
        datetime.datetime(2020, 1, 8, 0, 0), datetime.datetime(2020, 1, 8, 13, 30), None,
        datetime.datetime(2021, 2, 3), None, datetime.datetime(2021, 2, 3),
        datetime.datetime(2021, 2, 3, 10, 11, 12), None, None, None,
    ]


def test_every_time_gets_the_python_band(spark):
    times = list(range(-1, 2402)) + [None, 9999, -5]
    df = spark.createDataFrame([(t,) for t in times], "t int")
    got = [r[0] for r in df.select(time_band("t")).collect()]
    label = time_band_python()
    assert got == [label(t) for t in times]
    assert label(2400) == label(-5) == label(459) == "Νύχτα"
    assert label(460) is None and label(1175) is None and label(None) is None


def test_haversine_known_values_and_laws(spark):
    pts = [(34.0, -118.0, 35.0, -118.0), (0.0, 0.0, 0.0, 180.0), (34.1, -118.2, 34.1, -118.2),
           (10.0, 20.0, -30.0, 40.0), (None, 1.0, 2.0, 3.0)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    fwd = [r[0] for r in df.select(haversine_miles("a", "b", "c", "d")).collect()]
    back = [r[0] for r in df.select(haversine_miles("c", "d", "a", "b")).collect()]
    assert round(fwd[0], 6) == 69.094094
    assert round(fwd[1], 6) == 12436.936997
    assert fwd[2] == 0.0
    assert fwd[4] is None
    for x, y, p in zip(fwd[:4], back[:4], pts[:4]):
        assert math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-9)
        assert math.isclose(x, haversine_python(*p), rel_tol=1e-12, abs_tol=1e-9)
        assert x <= math.pi * 3958.8 + 1e-9


def test_parse_report_date_with_extra_patterns(spark):
    vals = ["2021/03/04", "04.03.2021 13:05", "2021-03-04", "junk"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(parse_report_date("v", ["yyyy/MM/dd", "dd.MM.yyyy HH:mm"])).collect()]
    assert got == [
        datetime.datetime(2021, 3, 4), datetime.datetime(2021, 3, 4, 13, 5), datetime.datetime(2021, 3, 4), None,
    ]
