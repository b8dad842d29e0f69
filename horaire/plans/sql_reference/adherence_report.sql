-- Adherence per line and direction.
SELECT line, direction, count(*) AS n_calls, count(deviation_s) AS n_matched,
    count(*) FILTER (WHERE deviation_s BETWEEN -60 AND 300) AS n_on_time,
    CASE WHEN count(deviation_s) > 0 THEN count(*) FILTER (WHERE deviation_s BETWEEN -60 AND 300) / count(deviation_s) END
        AS on_time_share,
    avg(deviation_s) AS mean_deviation_s
FROM stop_adherence GROUP BY ALL
