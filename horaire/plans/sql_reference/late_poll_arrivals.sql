-- Per requested line: kept rows, rows stored over 30 minutes after their stamp, worst lag in seconds.
SELECT route_code, count(*) AS n_rows,
    count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(stamp) > 1800000000) AS n_late,
    max(floor((epoch_us(received_at) - epoch_us(stamp)) / 1000000))::BIGINT AS max_lag_s
FROM classified WHERE reason IS NULL GROUP BY route_code
