-- Announced arrival against the passage's observed time, by horizon.
SELECT CAST(horizon AS INTEGER) AS horizon_min, count(*) AS n, avg(err) AS mean_error_min, avg(abs(err)) AS mean_abs_error_min
FROM (
    SELECT (epoch(arrival_time) - epoch(last(arrival_time ORDER BY stamp) OVER p)) / 60.0 AS err,
        least(greatest(floor((epoch(arrival_time) - epoch(stamp)) / 60.0), 0), 60) AS horizon
    FROM (
        SELECT *, sum(s) OVER (PARTITION BY line, direction, stop ORDER BY stamp ROWS UNBOUNDED PRECEDING) AS passage
        FROM (
            SELECT *, CASE WHEN lag(stamp) OVER w IS NULL
                        OR epoch(arrival_time) - epoch(lag(arrival_time) OVER w) > 180
                        OR epoch(stamp) - epoch(lag(stamp) OVER w) > 600 THEN 1 ELSE 0 END AS s
            FROM (
                SELECT line, direction, stop, stamp, min(arrival_time) AS arrival_time FROM timetable_actual
                WHERE NOT next AND arrival_time IS NOT NULL AND line IS NOT NULL AND stop IS NOT NULL
                  AND direction IN ('A', 'R')
                GROUP BY ALL
            )
            WINDOW w AS (PARTITION BY line, direction, stop ORDER BY stamp)
        )
    )
    WINDOW p AS (PARTITION BY line, direction, stop, passage ORDER BY stamp
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
) GROUP BY ALL
