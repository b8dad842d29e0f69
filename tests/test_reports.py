"""Reports over the observation table against the reference SQL, and the delay grid's rules."""

import datetime as dt

import pytest

from helpers import assert_same_rows, duckdb_rows
from horaire.operators import reports
from horaire.plans import feeds, observations, stops, tracking
from horaire.plans.sql import ORACLE

JOBS = {
    "load_actual_timetable": observations.timetable,
    "poll_records": observations.poll_records,
    "quarantine_poll_lines": observations.quarantine_poll_lines,
    "empty_polls": observations.empty_polls,
    "poll_slots": observations.poll_slots,
    "arrival_predictions": observations.arrival_predictions,
    "service_notices": observations.service_notices,
    "unparsed_messages": observations.unparsed_messages,
    "frequent_unparsed_messages": observations.frequent_unparsed_messages,
    "late_poll_arrivals": observations.late_poll_arrivals,
    "poll_quality_by_line_hour": observations.poll_quality_by_line_hour,
    "observed_lines": observations.observed_lines,
    "notice_vocabulary": observations.notice_vocabulary,
    "unparsed_count": observations.unparsed_count,
    "stops_by_direction": observations.stops_by_direction,
    "stops_in_both_directions": observations.stops_in_both_directions,
    "wait_stats_by_stop_hour": observations.wait_stats_by_stop_hour,
    "duplicate_polls": observations.duplicate_polls,
    "load_stops_mapping": stops.load_stops_mapping,
    "load_theoretical_timetable": feeds.load_theoretical_timetable,
    "active_services": feeds.active_services,
    "mapped_schedule": tracking.mapped_schedule,
    "stop_order": tracking.stop_order,
    "observed_passages": tracking.observed_passages,
    "observed_headways": tracking.observed_headways,
    "worst_stops_by_wait": observations.worst_stops_by_wait,
    "service_disruption_periods": tracking.service_disruption_periods,
    "prediction_accuracy_by_horizon": tracking.prediction_accuracy_by_horizon,
    "service_span_check": tracking.service_span_check,
    "vehicle_legs": tracking.vehicle_legs,
    "stop_adherence": tracking.stop_adherence,
    "trip_adherence": tracking.trip_adherence,
    "adherence_report": tracking.adherence_report,
    "excess_wait_time": tracking.excess_wait_time,
    "observed_run_times": tracking.observed_run_times,
    "stop_coverage_audit": stops.stop_coverage_audit,
    "line_stop_names": stops.line_stop_names,
    "crosswalk_coverage": stops.crosswalk_coverage,
    **{f"gtfs_{stem}": feeds.gtfs_query(stem) for stem in (
        "stops", "stop_times", "calendar", "calendar_dates", "routes", "trips", "shapes", "frequencies",
        "fare_attributes", "transfers", "feed_info")},
}


def test_every_reference_sql_has_a_job():
    assert sorted(ORACLE) == sorted(JOBS)


@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(JOBS[name](spark, data_dir), duckdb_rows(ORACLE[name], data_dir))


def test_grid_takes_the_minimum_and_keeps_unseen_stops(spark):
    t = dt.datetime(2017, 11, 30, 8, 0)
    arrivals = spark.createDataFrame([(t, 1, 5), (t, 1, 3), (t, 1, 3), (t, 2, 7)], "stamp timestamp_ntz, stop int, delay int")
    grid = reports.delay_grid(arrivals, [2, 1, 9])
    assert grid.columns == ["stamp", "2", "1", "9"]
    assert [tuple(r) for r in grid.collect()] == [(t, 7, 3, None)]


def test_grid_report_is_written_sorted(spark, sf_tiny, tmp_path):
    out = observations.delay_grid_report(spark, sf_tiny, str(tmp_path / "grid"))
    stamps = [r.stamp for r in out.collect()]
    assert stamps == sorted(stamps) and len(stamps) == len(set(stamps)) > 0
    header = next((tmp_path / "grid").glob("part-*.csv")).read_text().splitlines()[0]
    assert header.split(",") == out.columns


def test_worst_stops_rank_in_order(spark, sf_small):
    rows = observations.worst_stops_by_wait(spark, sf_small).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 20
    waits = [r.mean_wait for r in rows]
    assert waits == sorted(waits, reverse=True)


def test_line_prefilter_keeps_every_row_of_the_line(spark, sf_small, odd_dir):
    from pyspark.sql import functions as F

    from horaire.operators import polls as ops

    for data_dir in (sf_small, odd_dir):
        whole = observations.timetable(spark, data_dir).where(F.col("line") == 138).where(F.col("stop").isNotNull())
        narrowed = observations.line_timetable(spark, data_dir, 138).where(F.col("line") == 138).where(
            F.col("stop").isNotNull())
        assert_same_rows(narrowed, [tuple(r) for r in whole.collect()])
    zero_padded = spark.createDataFrame(
        [(1, None, dt.datetime(2017, 11, 30, 8, 1), "2017-11-30;08:00;0138_7;null null A 201711300804 4 mn |")],
        "poll_id bigint, route_code string, received_at timestamp_ntz, text string")
    assert ops.lines_possibly_for(zero_padded, 138).count() == 1


def test_busiest_stops_hold_their_share_of_all_observations(spark):
    rows = [(138, 1)] * 150 + [(138, 2)] * 49 + [(54, 1)] + [(None, 1)] * 900
    busiest = reports.approx_busiest_stops(spark.createDataFrame(rows, "line int, stop int"))
    assert sorted(map(tuple, busiest.collect())) == [(138, 1, 150), (138, 2, 49)]
