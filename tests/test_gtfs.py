"""Feed conforming by header name, typing, publishing and per-feed replacement."""

import datetime as dt

from pyspark.sql import functions as F

from horaire.operators import gtfs, schedule
from horaire.plans import feeds


def _feed(spark, rows):
    return spark.createDataFrame(rows, "feed_id string, file_name string, line_no int, text string")


STOPS = [
    ("F1", "stops.txt", 1, "﻿stop_name,stop_id,stop_lat,stop_lon,platform_code,location_type"),
    ("F1", "stops.txt", 2, '"Gare, Nord",S1,48.1,2.5,P1,0'),
    ("F1", "stops.txt", 3, '"Place ""X""",S2,"2,00",2.6,,x'),
    ("F1", "stops.txt", 4, '"Gare, Nord",S1,48.1,2.5,P1,0'),
    ("F1", "notes.txt", 1, "free text"),
    ("F2", "stops.txt", 1, "stop_id,stop_lat,stop_lon,zone_id"),
    ("F2", "stops.txt", 2, "T1,48.0,2.0,Z9"),
]


def test_conform_by_header_name(spark):
    rows = {(r.feed_id, r.stop_id): r for r in gtfs.gtfs_table(_feed(spark, STOPS), "stops").collect()}
    assert len(gtfs.gtfs_table(_feed(spark, STOPS), "stops").collect()) == 4  # repeated line kept
    s1 = rows[("F1", "S1")]
    assert s1.stop_name == "Gare, Nord" and s1.stop_lat == 48.1 and s1.zone_id is None and s1.location_type == 0
    s2 = rows[("F1", "S2")]
    assert s2.stop_name == 'Place "X"' and s2.stop_lat is None and s2.stop_lon == 2.6 and s2.location_type is None
    assert rows[("F2", "T1")].zone_id == "Z9" and rows[("F2", "T1")].stop_name is None


def test_headers_too_large_to_broadcast_give_the_same_fields(spark):
    lines = _feed(spark, STOPS + [("F3", "stops.txt", 2, "no,header")])
    sent, dealt = gtfs._with_header(lines), gtfs._with_header(lines, broadcast_bytes=0)
    assert sent.columns == dealt.columns
    assert sorted(map(str, sent.collect())) == sorted(map(str, dealt.collect()))
    assert sent.count() == 5


def test_small_headers_spare_the_lines_a_shuffle(spark):
    table = gtfs.gtfs_table(_feed(spark, STOPS), "stops")
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_type_errors_count_bad_values(spark):
    bad = {(r.feed_id, r.column_name): r.n_invalid for r in gtfs.type_errors(_feed(spark, STOPS)).collect()}
    assert bad == {("F1", "location_type"): 1, ("F1", "stop_lat"): 1}


def test_unknown_files_are_skipped(spark):
    long = gtfs.conform_feed_files(_feed(spark, STOPS))
    assert long.where(F.col("file_name") == "notes.txt").count() == 0
    assert long.where((F.col("feed_id") == "F2") & (F.col("line_no") == 2)).count() == len(gtfs.LAYOUTS["stops"])


def test_calendar_and_exceptions(spark):
    cal = spark.createDataFrame(
        [("F", "WK", 1, 1, 1, 1, 1, 0, 0, dt.date(2017, 11, 29), dt.date(2017, 12, 22))],
        "feed_id string, service_id string, monday int, tuesday int, wednesday int, thursday int, friday int, "
        "saturday int, sunday int, start_date date, end_date date",
    )
    exc = spark.createDataFrame(
        [("F", "WK", dt.date(2017, 12, 1), 2), ("F", "WK", dt.date(2017, 12, 2), 1)],
        "feed_id string, service_id string, date date, exception_type int",
    )
    days = [r.service_date for r in schedule.active_services(cal, exc, dt.date(2017, 11, 1), dt.date(2017, 12, 31)).collect()]
    assert len(days) == 18 + 1 - 1
    assert dt.date(2017, 11, 30) in days and dt.date(2017, 12, 1) not in days and dt.date(2017, 12, 2) in days


def test_upsert_replaces_only_the_loaded_feed(spark):
    db = "upsert_test"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    v1 = _feed(spark, STOPS)
    feeds.publish_feed_table(gtfs.gtfs_table(v1, "stops"), "stops", feed_id="F1", database=db)
    v2 = _feed(spark, [("F2", "stops.txt", 1, "stop_id,stop_lat,stop_lon"), ("F2", "stops.txt", 2, "T7,1.0,1.0")])
    out = feeds.publish_feed_table(gtfs.gtfs_table(v2, "stops"), "stops", feed_id="F2", database=db)
    ids = sorted((r.feed_id, r.stop_id) for r in out.collect())
    assert ids == [("F1", "S1"), ("F1", "S1"), ("F1", "S2"), ("F2", "T7")]
    again = feeds.publish_feed_table(gtfs.gtfs_table(v2, "stops"), "stops", feed_id="F2", database=db)
    assert sorted((r.feed_id, r.stop_id) for r in again.collect()) == ids


def test_reloading_a_feed_removes_the_rows_of_a_file_that_is_gone(spark):
    db = "reload_test"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    stops = [(f, "stops.txt", n, text) for f in ("F1", "F2") for n, text in ((1, "stop_id,stop_name"), (2, "S1, Quai "))]
    transfers = [(f, "transfers.txt", n, text) for f in ("F1", "F2") for n, text in ((1, "from_stop_id,to_stop_id"), (2, "S1,S1"))]
    feeds.upsert_feeds(spark, _feed(spark, stops + transfers), db)
    assert spark.table(f"{db}.gtfs_transfers").count() == 2
    feeds.upsert_feeds(spark, _feed(spark, [row for row in stops if row[0] == "F1"]), db)
    assert [r.feed_id for r in spark.table(f"{db}.gtfs_transfers").collect()] == ["F2"]
    assert sorted(r.feed_id for r in spark.table(f"{db}.gtfs_stops").collect()) == ["F1", "F2"]


def test_typed_table_with_an_empty_first_column(spark):
    rows = [("F1", "agency.txt", 1, "agency_id,agency_name,agency_url"), ("F1", "agency.txt", 2, ",Bus,http://bus.example")]
    row = gtfs.gtfs_table(_feed(spark, rows), "agency").first()
    assert not row.agency_id and (row.agency_name, row.agency_url) == ("Bus", "http://bus.example")


def test_real_feed_tables_load(spark, sf_small):
    counts = {(r.feed_id, r.table_name): r.n_rows for r in feeds.load_theoretical_timetable(spark, sf_small).collect()}
    assert counts and all(n >= 0 for n in counts.values())
    for (feed, table), n in counts.items():
        assert spark.table(table).where(F.col("feed_id") == feed).count() == n


def test_sequence_anomalies_of_calls_without_a_trip(spark):
    time = lambda minute: dt.datetime(1970, 1, 1, 8, minute)
    calls = [("F", None, 1, time(5)), ("F", None, 2, time(4)), ("F", None, 3, time(9)), ("F", "t", 1, time(1)), ("F", "t", 2, time(2)), ("F", "u", 1, None), ("F", "u", 1, time(1))]
    df = spark.createDataFrame(calls, "feed_id string, trip_id string, stop_sequence int, arrival_time timestamp_ntz")
    assert {tuple(r) for r in gtfs.stop_sequence_anomalies(df).collect()} == {("F", None, 3, 0, 0, 1), ("F", "u", 2, 1, 1, 0)}
