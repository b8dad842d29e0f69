"""DuckDB reference SQL for queries whose result SQL can state exactly.

Each query file in ``sql_reference/`` is one SELECT over the input tables
(``poll_lines``, ``line_stops``, ``stop_crosswalk``, ``feed_files``), the shared
stages in ``sql_reference/parts`` (the poll parse and the feed-line split) and
the results of other reference queries it depends on, which are added as CTEs
named after them. Tests run the composed SQL with DuckDB and compare it with
the Spark job of the same name.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql_reference")

# Reference queries that select from other reference queries.
DEPENDS: dict[str, tuple[str, ...]] = {
    "active_services": ("gtfs_calendar", "gtfs_calendar_dates"),
    "mapped_schedule": ("gtfs_calendar", "gtfs_calendar_dates", "gtfs_trips", "gtfs_stop_times", "gtfs_routes"),
    "stop_order": ("mapped_schedule",),
    "observed_headways": ("observed_passages",),
    "service_span_check": ("mapped_schedule", "observed_passages"),
    "vehicle_legs": ("observed_passages", "stop_order"),
    "stop_adherence": ("mapped_schedule", "observed_passages"),
    "trip_adherence": ("stop_adherence",),
    "adherence_report": ("stop_adherence",),
    "excess_wait_time": ("mapped_schedule", "observed_passages"),
    "observed_run_times": ("vehicle_legs", "mapped_schedule"),
    "stop_coverage_audit": ("operator_stops",),
    "line_stop_names": ("operator_stops",),
    "crosswalk_coverage": ("operator_stops", "gtfs_stops"),
}

# Reference files that only serve other queries (no job of their own name).
HELPERS = ("operator_stops",)


def _stage_body(part: str) -> str:
    """The CTE list of a stage file, without its leading comments and WITH keyword."""
    lines = (_SQL_DIR / "parts" / f"{part}.sql").read_text().splitlines()
    body = "\n".join(line for line in lines if not line.startswith("--")).strip()
    assert body.upper().startswith("WITH ")
    return body[5:]


def _query(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text().strip()


def _dependencies(name: str, seen: list[str] | None = None) -> list[str]:
    """Dependencies of a query in an order where each comes after its own."""
    seen = [] if seen is None else seen
    for dep in DEPENDS.get(name, ()):
        if dep not in seen:
            _dependencies(dep, seen)
            seen.append(dep)
    return seen


def compose(name: str, query: str | None = None) -> str:
    """The runnable SQL of a reference query: stages, dependencies as CTEs, then the query."""
    ctes = [_stage_body("poll_stages"), _stage_body("feed_stages")]
    ctes += [f"{dep} AS (\n{_query(dep)}\n)" for dep in _dependencies(name)]
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM (\n" + (query or _query(name)) + "\n)"


def available() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))


def over_timetable(query: str) -> str:
    """A query over the reference ``timetable_actual`` stage."""
    return compose("", query)


# Reports whose result the observation table states exactly.
_TIMETABLE_REPORTS = {
    "observed_lines": "SELECT DISTINCT line FROM timetable_actual",
    "notice_vocabulary": (
        "SELECT DISTINCT message FROM timetable_actual WHERE direction <> 'error' AND message IS NOT NULL"
    ),
    "unparsed_count": "SELECT count(*) AS n FROM unparsed",
    "stops_by_direction": (
        "SELECT DISTINCT line, direction, stop FROM timetable_actual "
        "WHERE stop IS NOT NULL AND direction IN ('A', 'R')"
    ),
    "stops_in_both_directions": (
        "SELECT line, stop FROM (SELECT DISTINCT line, direction, stop FROM timetable_actual "
        "WHERE stop IS NOT NULL AND direction IN ('A', 'R')) GROUP BY line, stop "
        "HAVING count(DISTINCT direction) = 2"
    ),
    "wait_stats_by_stop_hour": (
        "SELECT line, direction, stop, date_trunc('hour', stamp) AS hour_start, count(*) AS n, "
        "avg(delay) AS mean_wait, min(delay) AS min_wait, max(delay) AS max_wait FROM timetable_actual "
        "WHERE NOT next AND line IS NOT NULL AND stop IS NOT NULL AND arrival_time IS NOT NULL "
        "AND delay IS NOT NULL AND direction IN ('A', 'R') GROUP BY ALL"
    ),
    "duplicate_polls": "SELECT poll_id, count(*) AS n_copies FROM poll_lines GROUP BY poll_id HAVING count(*) >= 2",
    "load_stops_mapping": "SELECT line, bdgeo, stop_id FROM stop_crosswalk",
}

ORACLE: dict[str, str] = {name: compose(name) for name in available() if name not in HELPERS}
ORACLE.update({name: over_timetable(q) for name, q in _TIMETABLE_REPORTS.items()})
