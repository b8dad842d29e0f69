-- Runs of one repeated notice at a stop, successive polls at most 10 minutes apart.
SELECT line, direction, stop, min(stamp) AS start_stamp, state AS message, max(stamp) AS end_stamp, count(*) AS n_polls
FROM (
    SELECT *, sum(s) OVER (PARTITION BY line, direction, stop ORDER BY stamp ROWS UNBOUNDED PRECEDING) AS run
    FROM (
        SELECT *, CASE WHEN lag(state) OVER w IS NULL OR lag(state) OVER w <> state
                    OR epoch(stamp) - epoch(lag(stamp) OVER w) > 600 THEN 1 ELSE 0 END AS s
        FROM (
            SELECT line, direction, stop, stamp,
                CASE WHEN count(*) FILTER (WHERE message IS NULL) > 0 THEN '' ELSE min(message) END AS state
            FROM timetable_actual
            WHERE NOT next AND line IS NOT NULL AND stop IS NOT NULL AND direction IN ('A', 'R')
            GROUP BY ALL
        )
        WINDOW w AS (PARTITION BY line, direction, stop ORDER BY stamp)
    )
) WHERE state <> '' GROUP BY line, direction, stop, run, state
