"""Connections, geometric stop order, grids of all lines, observed feeds and the tracker check, on hand-made rows."""

import datetime as dt
import math
import random
from collections import Counter

from pyspark.sql import functions as F

from horaire.operators import  linear, observed_feed, reports
from horaire.sources.storage import write_reports

T = dt.datetime
DAY = dt.date(2017, 11, 30)


def at(hour, minute, second=0):
    return T(2017, 11, 30, hour, minute, second)


def test_nearest_places_equal_a_search_of_all_segments(spark):
    draw = random.Random(3)
    x = y = 0.0
    line = []
    for i in range(400):
        line.append((1, i, x, y))
        x, y = x + draw.uniform(-40, 60), y + draw.uniform(-50, 50)
    stops = [(1, s, draw.uniform(-500, 4500), draw.uniform(-900, 900)) for s in range(80)] + [(2, 99, 0.0, 0.0)]
    path = linear.segments(spark.createDataFrame(line, "k int, n int, x double, y double"), ["k"], ["n"])
    got = {r.s: r.along for r in linear.locate(spark.createDataFrame(stops, "k int, s int, x double, y double"), path, ["k"]).collect()}
    want = {}
    for _, s, px, py in stops[:-1]:
        best, start = (math.inf, 0.0), 0.0
        for (_, _, x1, y1), (_, _, x2, y2) in zip(line, line[1:]):
            length = math.hypot(x2 - x1, y2 - y1)
            share = min(max(((px - x1) * (x2 - x1) + (py - y1) * (y2 - y1)) / length**2, 0), 1)
            best = min(best, (round(math.hypot(px - x1 - share * (x2 - x1), py - y1 - share * (y2 - y1)), 6), start + share * length))
            start += length
        want[s] = best[1]
    assert got.keys() == want.keys() and all(abs(got[s] - want[s]) < 1e-3 for s in want)


def test_a_line_that_passes_twice_counts_at_its_first_pass(spark):
    there_and_back = spark.createDataFrame([(1, 0, 0.0, 0.0), (1, 1, 100.0, 0.0), (1, 2, 0.0, 0.0)], "k int, n int, x double, y double")
    stop = spark.createDataFrame([(1, 30.0, 5.0)], "k int, x double, y double")
    assert linear.locate(stop, linear.segments(there_and_back, ["k"], ["n"]), ["k"]).first().along == 30.0


def test_grids_of_all_lines_have_their_own_stops(spark, tmp_path):
    order = spark.createDataFrame([(138, "A", 0, 7), (138, "A", 1, 3), (138, "A", 2, 5), (2, "R", 0, 7)], "line int, direction string, position int, stop int")
    row = lambda line, d, stop, minute, delay, nxt=False, arrival=at(8, 0): (at(7, minute), line, stop, d, arrival, delay, None, nxt)
    actual = spark.createDataFrame([
        row(138, "A", 3, 1, 9), row(138, "A", 3, 1, 4), row(138, "A", 3, 1, None), row(138, "A", 7, 0, 2), row(138, "A", 5, 0, None),
        row(138, "A", 8, 2, 1), row(138, "A", 7, 3, 1, True), row(138, "A", 7, 4, 1, False, None), row(2, "R", 7, 1, -1), row(3, "A", 7, 1, 1),
    ], "stamp timestamp_ntz, line int, stop int, direction string, arrival_time timestamp_ntz, delay int, message string, next boolean")
    grids = reports.line_delay_grids(actual, order)
    assert {tuple(map(str, r)) for r in grids.collect()} == {
        ("138", "A", "2017-11-30 07:00:00", "[2, None, None]"), ("138", "A", "2017-11-30 07:01:00", "[None, 4, None]"), ("2", "R", "2017-11-30 07:01:00", "[-1]")}
    assert reports.line_delay_grids(actual, order, 2, "R").count() == 1 and reports.line_delay_grids(actual, order, 2, "A").count() == 0
    path = str(tmp_path / "grids")
    for _ in range(2):
        write_reports(reports.grid_lines(grids, order), path, ["line", "direction"], "stamp")
    written = {(r.line, r.direction): r.t for r in spark.read.text(path, wholetext=True).select("line", "direction", F.col("value").alias("t")).collect()}
    assert written == {(138, "A"): "stamp,7,3,5\n2017-11-30 07:00,2,,\n2017-11-30 07:01,,4,\n", (2, "R"): "stamp,7\n2017-11-30 07:01,-1\n"}


def test_observed_runs_become_a_feed_that_defines_its_ids(spark):
    calls = spark.createDataFrame([
        (138, "A", 284, 12, 0, 284, 12, at(23, 58), at(23, 58)), (138, "A", 284, 12, 1, 7, 3, at(23, 58) + dt.timedelta(minutes=7), at(23, 58)),
        (9, "R", 7, 1, 0, 7, 1, at(6, 0, 5), at(6, 0, 5)), (9, "R", 7, 1, 1, 8, 1, at(6, 1), at(6, 0, 5)),
    ], "line int, direction string, start_stop int, start_passage int, place int, stop int, passage int, observed_time timestamp_ntz, start_time timestamp_ntz")
    listed = spark.createDataFrame([(138, 284, "A", "GARE", 48.9, 2.3), (138, 284, "R", "GARE", 48.9, 2.3)], "line int, bdgeo int, dir string, stop_name string, lat double, lon double")
    feed = observed_feed.feed_tables(calls, listed)
    assert Counter(map(tuple, feed["stop_times"].collect())) == Counter([
        ("138:A:284:12", "23:58:00", "23:58:00", "138:284", 0), ("138:A:284:12", "24:05:00", "24:05:00", "138:7", 1),
        ("9:R:7:1", "06:00:05", "06:00:05", "9:7", 0), ("9:R:7:1", "06:01:00", "06:01:00", "9:8", 1)])
    assert {r.stop_id: r.stop_name for r in feed["stops"].collect()} == {"138:284": "GARE", "138:7": None, "9:7": None, "9:8": None}
    assert observed_feed.undefined_references(feed) == {}
    assert observed_feed.undefined_references(feed | {"stops": feed["stops"].where("stop_id != '9:8'")}) == {"stop_times.stop_id": 1}
