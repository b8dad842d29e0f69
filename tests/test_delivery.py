"""Trips behind tracked runs, service delivered and reachable stops, against plain versions."""

import datetime as dt
import heapq
import random

import pytest

from horaire.operators import driven, reach

MIDNIGHT = dt.datetime(2017, 11, 30)
CALLS = "run_id bigint, call_no int, trip_id string, line int, direction string, arrived_at timestamp_ntz"
PLANNED = "feed_id string, route_id string, direction_id int, trip_id string, shape_id string"
TIMES = "feed_id string, trip_id string, stop_sequence int, scheduled_time timestamp_ntz"


def clock(seconds):
    return None if seconds is None else MIDNIGHT + dt.timedelta(seconds=seconds)


def greedy(calls, planned, times):
    """Runs and trips settled one pair after another."""
    runs = {}
    for run, n, trip, line, way, at in calls:
        r = runs.setdefault(run, {"trip": set(), "line": set(), "way": set(), "at": {}})
        for key, value in (("trip", trip), ("line", line), ("way", way)):
            if value is not None:
                r[key].add(value)
        if at is not None:
            r["at"][n] = at
    first = lambda values: min(values, default=None)
    runs = {k: (first(r["trip"]), first(r["line"]), first(r["way"]), r["at"]) for k, r in runs.items()}
    named = {r[0] for r in runs.values()}
    routes = {(r[1], r[2], *p[:3]) for r in runs.values() for p in planned if p[3] == r[0] and None not in (r[1], r[2], *p[:3])}
    due = {}
    for feed, trip, sequence, at in times:
        if sequence is not None:
            known = due.setdefault((feed, trip), {})
            known[sequence] = min((t for t in (known.get(sequence), at) if t is not None), default=None)
    pairs = []
    for run, (trip, line, way, at) in runs.items():
        for p in planned:
            if trip is None and p[3] not in named and (line, way, *p[:3]) in routes:
                plan = [t for _, t in sorted(due.get((p[0], p[3]), {}).items())]
                gaps = [abs((t - plan[n - 1]).total_seconds()) for n, t in at.items() if 0 < n <= len(plan) and plan[n - 1] is not None]
                if gaps and sum(gaps) / len(gaps) <= 900:
                    pairs.append((sum(gaps) / len(gaps), run, p[3]))
    found, used = {k: (r[0], None) for k, r in runs.items()}, set()
    for gap, run, trip in sorted(pairs):
        if found[run][0] is None and trip not in used:
            found[run] = (trip, gap)
            used.add(trip)
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_runs_take_the_nearest_free_trips(spark, seed):
    draw = random.Random(seed)
    planned, times, calls = [], [], []
    for i in range(60):
        route, way = i % 3, i % 2
        trip = f"t{i:02}"
        planned.append(("F", f"r{route}", way, trip, "s"))
        start = 25000 + 240 * i
        # Sequences start at 0 and leave gaps; a time may be missing, a line repeated.
        times += [("F", trip, 2 * n, None if draw.random() < 0.1 else clock(start + 120 * n)) for n in range(5)]
        times.append(times[-1])
        login = trip if draw.random() < 0.4 or i < 6 else None
        off = draw.choice([-600, -240, 0, 240, 240, 500])
        rows = [(i, n + 1, login, route, "AR"[way], None if draw.random() < 0.2 else clock(start + 120 * n + off)) for n in range(5)]
        calls += rows + rows[:1]
    calls += [(900, 1, None, None, "A", clock(26000)), (901, 1, None, 7, "A", clock(26000)), (902, 9, None, 0, "A", clock(26000)), (903, 1, "unplanned", 0, "A", None)]
    planned += [("F", None, 0, "no route", None), ("F", "r0", None, "no direction", None)]
    got = driven.identify_runs(spark.createDataFrame(calls, CALLS), spark.createDataFrame(planned, PLANNED), spark.createDataFrame(times, TIMES)).collect()
    want = greedy(calls, planned, times)
    assert len(got) == len(want) and sum(r.gap_s is not None for r in got) > 10
    assert {r.run_id: (r.trip_id, r.gap_s) for r in got} == want


def test_service_delivered_counts_lost_trips(spark):
    planned = spark.createDataFrame([
        ("F", "r", 0, "a", "s"), ("F", "r", 0, "b", "s"), ("F", "r", 0, "c", None), ("F", None, 0, "d", "one point"), ("F", "lost", 0, "e", "s")], PLANNED)
    runs = spark.createDataFrame([(1, "a", None), (2, "a", None), (3, "c", 20.0), (4, None, None)], "run_id bigint, trip_id string, gap_s double")
    point = lambda shape, n, lat: ("F", shape, n, lat, 2.0)
    shapes = spark.createDataFrame(
        [point("s", 3, 49.0), point("s", 1, 48.0), point("s", 1, 48.0), point("s", 2, None), point("one point", 1, 48.0)],
        "feed_id string, shape_id string, shape_pt_sequence bigint, shape_pt_lat double, shape_pt_lon double")
    got = {r.route_id: tuple(r)[2:] for r in driven.service_delivered(driven.trips_delivered(planned, runs, shapes)).collect()}
    degree = pytest.approx(111.19508)
    assert got == {"r": (3, 2, pytest.approx(2 * 111.19508), degree, pytest.approx(0.5)), None: (1, 0, 0.0, 0.0, None), "lost": (1, 0, degree, 0.0, 0.0)}


def earliest(calls, transfers, origin, start, end):
    """Earliest arrivals with the fewest rides, by search over (time, rides, stop)."""
    queue, seen, best = [(start, 0, origin)], set(), {}
    while queue:
        at, n, stop = heapq.heappop(queue)
        if at > end or (at, n, stop) in seen:
            continue
        seen.add((at, n, stop))
        best.setdefault(stop, (at, n))
        for kind, src, dst, walk in transfers:
            if src == stop and dst is not None and kind != 3:
                heapq.heappush(queue, (at + max(walk or 0, 0), n, dst))
        for trip, s, sequence, _, leaves in calls:
            if s == stop and None not in (trip, sequence, leaves) and leaves >= at:
                for other, dst, later, arrives, _ in calls:
                    if other == trip and None not in (dst, later, arrives) and later > sequence and arrives >= leaves:
                        heapq.heappush(queue, (arrives, n + 1, dst))
    return {stop: found for stop, found in best.items() if stop != origin}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_reachable_stops_equal_a_search_from_each_stop(spark, seed):
    draw = random.Random(seed)
    stops = [f"s{i}" for i in range(14)]
    calls = []
    for trip in range(16):
        at = draw.randrange(0, 1500)
        for n, stop in enumerate(draw.sample(stops, 5)):
            # Some times are missing or go back.
            arrives = None if draw.random() < 0.05 else max(at - 400 * (draw.random() < 0.1), 0)
            calls.append((f"t{trip}", stop, n, arrives, None if draw.random() < 0.05 else at + draw.choice([0, 0, 30])))
            at += draw.choice([0, 120, 240, 400])
    calls += [calls[0], (None, "s1", 1, 5, 5), ("t1", None, 9, 5, 5), ("t1", "s2", None, 5, 5)]
    transfers = [(draw.choice([None, 0, 2, 3]), *draw.sample(stops, 2), draw.choice([None, -5, 60, 300])) for _ in range(8)] + [(0, "s1", None, 5), (0, "s1", "s1", 5)]
    got = reach.reachable_stops(
        spark.createDataFrame([("F", *c) for c in calls], "feed_id string, trip_id string, stop_id string, stop_sequence int, arrival_s bigint, departure_s bigint"),
        spark.createDataFrame([("F", *t) for t in transfers], "feed_id string, transfer_type int, from_stop_id string, to_stop_id string, min_transfer_time int"),
        0, 2000).collect()
    want = {(s, dst): found for s in stops for dst, found in earliest(calls, transfers, s, 0, 2000).items()}
    assert len(got) == len(want) > 40 and max(r.n_rides for r in got) > 1
    assert {(r.from_stop_id, r.to_stop_id): (r.arrival_s, r.n_rides) for r in got} == want
