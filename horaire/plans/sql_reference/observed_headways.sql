-- Headways between consecutive passages per stop.
SELECT line, direction, stop, count(*) AS n_headways, avg(h) AS mean_headway_min,
    CASE WHEN avg(h) > 0 THEN stddev_pop(h) / avg(h) END AS cv, count(*) FILTER (WHERE h < 2) AS n_bunched
FROM (
    SELECT line, direction, stop,
        (epoch(observed_time) - epoch(lag(observed_time) OVER (PARTITION BY line, direction, stop ORDER BY passage))) / 60.0 AS h
    FROM observed_passages
) WHERE h IS NOT NULL GROUP BY ALL
