"""Passages, legs and adherence, checked against plain-Python versions on small inputs."""

import datetime as dt
import random

import pytest

from horaire.operators import passages
from horaire.plans import tracking

T = dt.datetime
SCHEMA = ("stamp timestamp_ntz, line int, stop int, direction string, arrival_time timestamp_ntz, "
          "delay int, message string, next boolean")


def _brute_passages(rows):
    """Reference: sort polls of one stop, split on jumps > 3 min or gaps > 10 min."""
    firsts = {}
    for stamp, arr in rows:
        firsts[stamp] = min(arr, firsts.get(stamp, arr))
    out, prev = [], None
    for stamp in sorted(firsts):
        arr = firsts[stamp]
        if prev is None or (arr - prev[1]).total_seconds() > 180 or (stamp - prev[0]).total_seconds() > 600:
            out.append([])
        out[-1].append((stamp, arr))
        prev = (stamp, arr)
    return [(i + 1, p[-1][1], p[0][0], p[-1][0], len(p)) for i, p in enumerate(out)]


def test_passages_match_a_plain_python_version(spark):
    rnd = random.Random(7)
    rows, polls_ = [], []
    base = T(2017, 11, 30, 6, 0)
    for k in range(300):
        stamp = base + dt.timedelta(minutes=k // 2 + (k % 3) * 7)
        arr = stamp + dt.timedelta(minutes=rnd.choice([0, 1, 2, 5, 9, 14]))
        polls_.append((stamp, arr))
        rows.append((stamp, 138, 7, "A", arr, 3, None, False))
        rows.append((stamp, 138, 7, "A", arr, 3, None, False))  # repeated poll rows change nothing
    rows.append((base, 138, 7, "A", None, None, "DEVIATION", False))
    rows.append((base, 138, 7, "A", base, 0, None, True))
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(
        (r.passage, r.observed_time, r.first_stamp, r.last_stamp, r.n_polls)
        for r in passages.observed_passages(df).collect()
    )
    assert got == _brute_passages(polls_)


def test_legs_take_the_earliest_successor_within_the_window(spark):
    seen = spark.createDataFrame(
        [
            (1, "A", 10, 1, T(2017, 11, 30, 8, 0)),
            (1, "A", 11, 1, T(2017, 11, 30, 7, 59)),
            (1, "A", 11, 2, T(2017, 11, 30, 8, 4)),
            (1, "A", 11, 3, T(2017, 11, 30, 8, 9)),
            (1, "A", 10, 2, T(2017, 11, 30, 9, 0)),
            (1, "A", 11, 4, T(2017, 11, 30, 9, 15)),
        ],
        "line int, direction string, stop int, passage int, observed_time timestamp_ntz",
    )
    order = spark.createDataFrame([(1, "A", 0, 10), (1, "A", 1, 11)], "line int, direction string, position int, stop int")
    legs = sorted(tuple(r) for r in passages.vehicle_legs(seen, order).collect())
    assert legs == [(1, "A", 10, 1, 11, 2, 4), (1, "A", 10, 2, 11, 4, 15)]


def test_error_model_beats_the_mean_on_held_out_polls(spark, sf_small):
    from horaire.operators import models
    from horaire.plans import observations, tracking

    scored = tracking.arrival_error_model(spark, sf_small).cache()
    r = models.holdout_errors(scored).first()
    assert r.n > 0 and r.model_mae <= r.baseline_mae
    assert scored.count() == passages.prediction_errors(observations.timetable(spark, sf_small)).count()


def test_trajectories_follow_kept_legs(spark):
    def at(m):
        return T(2017, 11, 30, 8, m)

    seen = spark.createDataFrame(
        [(1, "A", s, p, at(m)) for s, p, m in [(10, 1, 0), (11, 1, 3), (12, 1, 7), (13, 1, 9),
                                                 (10, 2, 1), (12, 2, 30)]],
        "line int, direction string, stop int, passage int, observed_time timestamp_ntz",
    )
    order = spark.createDataFrame([(1, "A", i, s) for i, s in enumerate((10, 11, 12, 13))],
                                  "line int, direction string, position int, stop int")
    legs = passages.vehicle_legs(seen, order)
    runs = {(r.start_stop, r.start_passage): r for r in passages.vehicle_trajectories(passages.run_calls(legs, order, seen)).collect()}
    # 10/1 and 10/2 both reach 11/1; the shorter leg (10/2, 2 minutes) is kept, so 10/1 starts no run.
    assert set(runs) == {(10, 2)}
    run = runs[(10, 2)]
    assert (run.end_stop, run.end_passage, run.n_stops) == (13, 1, 4)
    assert run.start_time == at(1) and run.end_time == at(9)


@pytest.mark.parametrize("job", [
    tracking.stop_adherence, tracking.vehicle_trajectories, tracking.observed_run_times, tracking.connection_reliability, tracking.arrival_error_model])
def test_poll_log_is_parsed_once(spark, sf_tiny, job):
    # The result comes from stored passages, so using them several times doesn't parse the log again.
    assert not [f for f in job(spark, sf_tiny).inputFiles() if "poll_lines" in f]
