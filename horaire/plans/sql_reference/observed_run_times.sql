-- Observed leg times beside planned times of the same stop pairs.
WITH firsts AS (
    SELECT feed_id, service_date, trip_id, line, direction, stop,
        arg_min(scheduled_time, stop_sequence) AS t
    FROM mapped_schedule WHERE scheduled_time IS NOT NULL AND stop IS NOT NULL GROUP BY ALL
), obs AS (
    SELECT line, direction, stop, to_stop, count(*) AS n_observed, avg(travel_min) AS mean_observed_min
    FROM vehicle_legs GROUP BY ALL
), planned AS (
    SELECT o.line, o.direction, o.stop, o.to_stop, avg((epoch(b.t) - epoch(a.t)) / 60.0) AS mean_planned_min
    FROM obs o
    JOIN firsts a ON a.line = o.line AND a.direction = o.direction AND a.stop = o.stop
    JOIN firsts b ON b.feed_id = a.feed_id AND b.service_date = a.service_date AND b.trip_id = a.trip_id
     AND b.line = a.line AND b.direction = a.direction AND b.stop = o.to_stop
    GROUP BY ALL
)
SELECT o.line, o.direction, o.stop, o.to_stop, o.n_observed, o.mean_observed_min, p.mean_planned_min
FROM obs o LEFT JOIN planned p USING (line, direction, stop, to_stop)
