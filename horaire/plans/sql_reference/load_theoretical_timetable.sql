-- Data lines per feed and known file.
SELECT feed_id, 'gtfs_' || regexp_replace(file_name, '\.txt$', '') AS table_name, count(*) FILTER (WHERE line_no > 1) AS n_rows
FROM feed_files
WHERE file_name IN ('agency.txt', 'calendar.txt', 'calendar_dates.txt', 'fare_attributes.txt', 'fare_rules.txt',
    'feed_info.txt', 'frequencies.txt', 'routes.txt', 'shapes.txt', 'stop_times.txt', 'stops.txt', 'transfers.txt',
    'trips.txt', 'stop_extensions.txt')
GROUP BY ALL
