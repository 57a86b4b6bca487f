"""Column functions and generic operators on small made-up values."""

import datetime

import pytest
from pyspark.sql import functions as F

from blotter import functions as fn
from blotter.operators import (
    count_where,
    null_profile,
    rate_by,
    top_k_per_group,
)


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def apply(spark, values, expr, dtype="string"):
    return [r[0] for r in one_column(spark, values, dtype).select(expr(F.col("v"))).collect()]


def test_strict_dates(spark):
    values = ["02/29/2020 12:00:00 AM", "02/30/2016 12:00:00 AM", "3/4/2015 12:00:00 AM",
              "03/04/2015 00:00:00 AM", "03/04/2015 12:00:00 am", "12/31/2020 11:59:59 PM",
              "2016-03-04", "", None, "13/01/2020 12:00:00 AM", "01/01/0000 12:00:00 AM"]
    expected = [datetime.date(2020, 2, 29), None, None, None, None, datetime.date(2020, 12, 31),
                None, None, None, None, None]
    assert apply(spark, values, fn.strict_date) == expected
    timestamps = apply(spark, values, fn.strict_timestamp)
    assert [t.date() if t else None for t in timestamps][:6] == expected[:6]


def test_token_year(spark):
    values = ["02/30/2016 12:00:00 AM", "3/4/2015 12:00:00 AM", "2016-03-04", "", None, "01/02/x 1"]
    assert apply(spark, values, fn.token_year) == [2016, 2015, None, None, None, None]


def test_signed_int_and_recorded_age(spark):
    values = ["17", " 31", "-1", "0", "24.5", "abc", "NaN", "1O", "", None, "99999999999999999999999"]
    assert apply(spark, values, fn.signed_int) == [17, 31, -1, 0, None, None, None, None, None, None,
                                                   2**63 - 1]
    assert apply(spark, values, fn.recorded_age) == [17, 31, None, None, None, None, None, None, None,
                                                     None, None]


def test_clock_minutes(spark):
    values = ["5", "1430", "2359", "2400", "1260", " 0800 ", "x", None]
    assert apply(spark, values, fn.clock_minutes) == [5, 870, 1439, None, None, 480, None, None]


def test_parse_currency(spark):
    values = ["$52,431", "$1", "---", "N/A", "$", "$250,000+", "not reported", "", None, "NaN"]
    assert apply(spark, values, fn.parse_currency) == [52431.0, 1.0] + [None] * 8


def test_split_first_and_tokens(spark):
    values = ["  0100 Pointed a handgun ", "0300  Two spaces", "0500", "\t", None]
    parts = apply(spark, values, fn.split_first)
    assert [tuple(p) for p in parts] == [("0100", "Pointed a handgun"), ("0300", " Two spaces"),
                                         ("0500", None), (None, None), (None, None)]
    tokens = apply(spark, ["0100  0200", None, ""], fn.code_tokens)
    assert tokens == [["0100", "0200"], [], []]
    kept = apply(spark, ["0100  0200"], lambda c: fn.code_tokens(c, keep_empty=True))
    assert kept == [["0100", "", "0200"]]


def test_keys_and_labels(spark):
    assert apply(spark, ["Central ", "\tcentral", "", None], fn.area_key) == ["CENTRAL", "CENTRAL", None, None]
    assert apply(spark, ["North Hollywood", "WEST LOS ANGELES", "Harbor"], fn.station_key) == [
        "N HOLLYWOOD", "WEST LA", "HARBOR"]
    assert apply(spark, ["BEGUN", "Weapon", "firearm", None],
                 lambda c: fn.contains_any(c, ["GUN", "WEAPON"])) == [True, True, False, False]
    ages = apply(spark, [-1, 17, 18, 24, 25, 64, 65, None], fn.age_group, "int")
    assert ages == ["children", "children", "young adults", "young adults", "adults", "adults",
                    "elderly", "unknown"]
    assert apply(spark, [True, False, None], fn.flag, "boolean") == [1, 0, 0]
    assert apply(spark, ["a", "b", None], lambda c: fn.remap(c, {"a": "x"})) == ["x", "b", None]


def test_distances_and_locations(spark):
    df = spark.createDataFrame([(34.1, -118.0), (0.0, 0.0), (None, 0.0), (0.0, 5.0)], "lat double, lon double")
    kept = df.where(fn.off_null_island("lat", "lon")).collect()
    assert [(r.lat, r.lon) for r in kept] == [(34.1, -118.0), (0.0, 5.0)]
    assert df.where(fn.located("lat", "lon")).count() == 2
    row = df.limit(1).select(
        fn.planar_km("lat", "lon", F.lit(34.0), F.lit(-118.0)).alias("d"),
        fn.planar_km("lat", "lon", F.lit(34.0), F.lit(-118.5), cos_of_degrees=True).alias("w"),
    ).first()
    assert row.d == pytest.approx(11.025, abs=1e-9)
    assert row.w == pytest.approx(110.25 * ((0.1**2 + (0.5 * __import__("math").cos(34.0))**2) ** 0.5))


def test_percentage_and_per_capita(spark):
    df = spark.createDataFrame([(1, 3, 2.0, 0), (2, 0, None, 5)], "a int, b int, c double, d int")
    rows = df.select(fn.percentage("a", "b").alias("p"), fn.per_capita("c", "a", "d").alias("q")).collect()
    assert rows[0].p == pytest.approx(100 / 3) and rows[0].q is None
    assert rows[1].p is None and rows[1].q is None


def test_rates_counts_and_top_k(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 0), ("b", 1), ("b", 1), (None, 1), ("c", 0)], "k string, v int")
    rates = {r.k: (r.n_total, r.n_matching, r.pct) for r in rate_by(df, ["k"], F.col("v") == 1).collect()}
    assert rates == {"a": (2, 1, 50.0), "b": (2, 2, 100.0), "c": (1, 0, 0.0)}
    kept = {r.k for r in rate_by(df, ["k"], F.col("v") == 1, keep_zero=False, keep_null_keys=True).collect()}
    assert kept == {"a", "b", None}
    counted = {r.k: r.n_matching for r in count_where(df, ["k"], F.col("v") == 1, keep_zero=False).collect()}
    assert counted == {"a": 1, "b": 2, None: 1}
    top = top_k_per_group(df, ["k"], [F.desc("v")], 1).where("k = 'a'").collect()
    assert [(r.v, r["rank"]) for r in top] == [(1, 1)]


def test_null_profile_treats_nan_as_missing_only_in_floats(spark):
    df = spark.createDataFrame([(None, float("nan"), "NaN"), ("x", 1.0, None)], "s string, d double, t string")
    profile = {r.column_name: (r.n_rows, r.n_missing) for r in null_profile(df).collect()}
    assert profile == {"s": (2, 1), "d": (2, 1), "t": (2, 1)}
