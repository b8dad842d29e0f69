"""Scalar parsing rules and projections."""

import datetime as dt
import math

from pyspark.sql import functions as F

from horaire.functions import geo
from horaire.functions.text import clean_int, compact_date, csv_fields, fold_name, service_time, strict_double, strict_int


def _one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_integer_cleaning(spark):
    df = _one_col(spark, [" 7 ", "+7", "1.5", "", "2147483648", "n/a", "609383.0", "\t-3\n", None])
    got = [r[0] for r in df.select(clean_int("v")).collect()]
    assert got == [7, 7, None, None, None, None, None, -3, None]


def test_strict_numbers_and_dates(spark):
    df = _one_col(spark, ["12", " 3 ", "1d", "NaN", "2,00", "1.5e3", "20171130", "20171399", "2017113"])
    rows = df.select(strict_int("v"), strict_double("v"), compact_date("v")).collect()
    assert [r[0] for r in rows] == [12, 3, None, None, None, None, 20171130, 20171399, 2017113]
    assert [r[1] for r in rows] == [12.0, None, None, None, None, 1500.0, 20171130.0, 20171399.0, 2017113.0]
    assert [r[2] for r in rows][6:] == [dt.date(2017, 11, 30), None, None]


def test_service_times_pass_midnight(spark):
    df = _one_col(spark, ["05:24:00", "5:24:00", "25:10:00", "", "24:60:00", "x"])
    got = [r[0] for r in df.select(service_time("v")).collect()]
    assert got == [dt.datetime(1970, 1, 1, 5, 24), dt.datetime(1970, 1, 1, 5, 24), dt.datetime(1970, 1, 2, 1, 10),
                   None, None, None]


def test_csv_fields_unquote(spark):
    df = _one_col(spark, ['a,"Gare, Nord","say ""hi""",,'])
    assert df.select(csv_fields("v")).first()[0] == ["a", "Gare, Nord", 'say "hi"', "", ""]


def test_lambert_control_points(spark):
    df = spark.createDataFrame([(618115, 2430676)], "x int, y int")
    r = geo.lambert_to_wgs84(df, "x", "y").first()
    assert abs(r.lat - 48.87414278182) < 2e-8 and abs(r.lon - 2.58331732871) < 1e-8
    back = geo.wgs84_to_lambert(spark.createDataFrame([(48.87414278182, 2.58331732871)], "lat double, lon double"),
                                "lat", "lon").first()
    assert abs(back.x - 618115) < 0.01 and abs(back.y - 2430676) < 0.01


def test_lambert93_origin_and_round_trip(spark):
    pts = spark.createDataFrame([(46.5, 3.0), (48.8566, 2.3522), (43.2965, 5.3698)], "lat double, lon double")
    fwd = geo.wgs84_to_lambert(pts, "lat", "lon", geo.LAMBERT_93).withColumnsRenamed({"lat": "lat0", "lon": "lon0"})
    first = fwd.first()
    assert abs(first.x - 700000) < 1e-3 and abs(first.y - 6600000) < 1e-3
    for r in geo.lambert93_to_wgs84(fwd, "x", "y").collect():
        assert abs(r.lat - r.lat0) < 1e-8 and abs(r.lon - r.lon0) < 1e-8


def test_zone_round_trips_within_a_centimetre(spark):
    pts = spark.createDataFrame([(600000.0 + 1000 * i, 2200000.0 + 2000 * i) for i in range(5)], "x double, y double")
    for zone in (geo.LAMBERT_I, geo.LAMBERT_II, geo.LAMBERT_III, geo.LAMBERT_IV, geo.LAMBERT_II_EXTENDED):
        ll = geo.lambert_to_wgs84(pts, "x", "y", zone)
        back = geo.wgs84_to_lambert(ll, "lat", "lon", zone, x="x2", y="y2")
        for r in back.collect():
            assert math.hypot(r.x2 - r.x, r.y2 - r.y) < 0.01


def test_filter_on_projected_column_keeps_plan_small(spark):
    df = spark.createDataFrame([(618115, 2430676), (None, 1)], "x int, y int")
    out = geo.lambert_to_wgs84(df, "x", "y").where(F.col("lat").isNotNull())
    assert len(out._jdf.queryExecution().optimizedPlan().toString()) < 60_000
    assert out.count() == 1


def test_csv_fields_keep_an_empty_first_field(spark):
    lines = [",a,b", ",,b", '"",x', "", 'a,"b,""c""",']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, v string")
    got = [r[0] for r in df.orderBy("i").select(csv_fields("v")).collect()]
    assert got == [["", "a", "b"], ["", "", "b"], ["", "x"], [""], ["a", 'b,"c"', ""]]


def test_names_fold_beyond_latin_1_and_decomposed(spark):
    df = spark.createDataFrame([("Škoda",), ("Škoda",), ("Łódź é",)], "v string")
    assert [r[0] for r in df.select(fold_name("v")).collect()] == ["SKODA", "SKODA", "ŁODZ E"]
