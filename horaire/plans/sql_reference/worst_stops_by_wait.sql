-- The 20 stops with the longest mean first-vehicle wait.
SELECT CAST(row_number() OVER (ORDER BY mean_wait DESC, line, direction, stop) AS INTEGER) AS rank,
    line, direction, stop, mean_wait, n
FROM (
    SELECT line, direction, stop, avg(delay) AS mean_wait, count(*) AS n FROM timetable_actual
    WHERE NOT next AND line IS NOT NULL AND stop IS NOT NULL AND arrival_time IS NOT NULL AND delay IS NOT NULL
      AND direction IN ('A', 'R')
    GROUP BY ALL
) ORDER BY mean_wait DESC, line, direction, stop LIMIT 20
