-- Dated planned calls of 2017-11-30 with observed line, direction and operator stop.
SELECT a.feed_id, a.service_date, t.trip_id, r.line,
    CASE t.direction_id WHEN 0 THEN 'A' WHEN 1 THEN 'R' END AS direction,
    st.stop_sequence, st.stop_id, xw.bdgeo AS stop,
    a.service_date + (st.arrival_time - TIMESTAMP '1970-01-01 00:00:00') AS scheduled_time
FROM (
    SELECT DISTINCT feed_id, service_id, service_date FROM (
        SELECT c.feed_id, c.service_id, DATE '2017-11-30' AS service_date FROM gtfs_calendar c
        WHERE c.service_id IS NOT NULL AND DATE '2017-11-30' BETWEEN c.start_date AND c.end_date AND c.thursday = 1
        UNION
        SELECT feed_id, service_id, date FROM gtfs_calendar_dates
        WHERE exception_type = 1 AND service_id IS NOT NULL AND date = DATE '2017-11-30'
    ) s
    WHERE NOT EXISTS (
        SELECT 1 FROM gtfs_calendar_dates x WHERE x.feed_id = s.feed_id AND x.service_id = s.service_id
          AND x.date = s.service_date AND x.exception_type = 2)
) a
JOIN gtfs_trips t ON t.feed_id = a.feed_id AND t.service_id = a.service_id
JOIN gtfs_stop_times st ON st.feed_id = t.feed_id AND st.trip_id = t.trip_id
LEFT JOIN (
    SELECT feed_id, route_id,
        min(CASE WHEN regexp_full_match(route_short_name, '[0-9]+') THEN try_cast(route_short_name AS INTEGER) END) AS line
    FROM gtfs_routes GROUP BY ALL
) r ON r.feed_id = t.feed_id AND r.route_id = t.route_id
LEFT JOIN (
    SELECT line, stop_id, bdgeo FROM (
        SELECT *, row_number() OVER (PARTITION BY line, stop_id
            ORDER BY jaccard DESC NULLS LAST, distance ASC NULLS LAST, bdgeo) AS rn
        FROM stop_crosswalk WHERE bdgeo IS NOT NULL) WHERE rn = 1
) xw ON xw.line = r.line AND xw.stop_id = st.stop_id
