-- Per line: listed stops, mapped, ambiguous, and crosswalk pairs pointing to unknown GTFS stops.
WITH listed AS (SELECT DISTINCT line, bdgeo FROM operator_stops WHERE line IS NOT NULL AND bdgeo > 0),
targets AS (SELECT line, bdgeo, count(DISTINCT stop_id) AS n FROM stop_crosswalk GROUP BY ALL),
unknown AS (
    SELECT line, count(*) AS n FROM (SELECT DISTINCT line, bdgeo, stop_id FROM stop_crosswalk) x
    WHERE stop_id NOT IN (SELECT stop_id FROM gtfs_stops WHERE stop_id IS NOT NULL) GROUP BY line
)
SELECT l.line, count(*) AS n_stops, count(*) FILTER (WHERE t.n >= 1) AS n_mapped,
    count(*) FILTER (WHERE t.n >= 2) AS n_ambiguous, coalesce(any_value(u.n), 0) AS n_unknown_targets
FROM listed l LEFT JOIN targets t USING (line, bdgeo) LEFT JOIN unknown u ON u.line = l.line
GROUP BY l.line
