-- Calls, matched calls, on-time calls and mean deviation per dated trip.
SELECT feed_id, service_date, trip_id, count(*) AS n_calls, count(deviation_s) AS n_matched,
    count(*) FILTER (WHERE deviation_s BETWEEN -60 AND 300) AS n_on_time, avg(deviation_s) AS mean_deviation_s
FROM stop_adherence GROUP BY ALL
