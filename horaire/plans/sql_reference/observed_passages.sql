-- Repeated first-vehicle predictions collapsed into passages.
SELECT line, direction, stop, CAST(passage AS INTEGER) AS passage, arg_max(arrival_time, stamp) AS observed_time,
    min(stamp) AS first_stamp, max(stamp) AS last_stamp, count(*) AS n_polls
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
GROUP BY ALL
