-- Observed minus scheduled implied wait, sum(h^2) / (2 sum(h)) over neighbouring gaps.
WITH sched AS (
    SELECT line, direction, stop, sum(h * h) / (2 * sum(h)) AS swt_min FROM (
        SELECT line, direction, stop,
            (epoch(t) - epoch(lag(t) OVER (PARTITION BY line, direction, stop ORDER BY t))) / 60.0 AS h
        FROM (SELECT DISTINCT line, direction, stop, scheduled_time AS t FROM mapped_schedule
              WHERE scheduled_time IS NOT NULL AND line IS NOT NULL AND direction IS NOT NULL AND stop IS NOT NULL)
    ) WHERE h IS NOT NULL GROUP BY ALL HAVING sum(h) > 0
), obs AS (
    SELECT line, direction, stop, sum(h * h) / (2 * sum(h)) AS awt_min FROM (
        SELECT line, direction, stop,
            (epoch(observed_time) - epoch(lag(observed_time) OVER (PARTITION BY line, direction, stop ORDER BY observed_time))) / 60.0 AS h
        FROM observed_passages
    ) WHERE h IS NOT NULL GROUP BY ALL HAVING sum(h) > 0
)
SELECT line, direction, stop, swt_min, awt_min, awt_min - swt_min AS ewt_min FROM sched JOIN obs USING (line, direction, stop)
