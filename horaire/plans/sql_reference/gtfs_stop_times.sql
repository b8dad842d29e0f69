-- Typed stop_times.txt of every feed, columns by header name.
SELECT feed_id,
    nullif(fields[list_position(header, 'trip_id')], '') AS trip_id,
    CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'arrival_time')], ''), '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') THEN TIMESTAMP '1970-01-01 00:00:00' + to_seconds(try_cast(regexp_extract(nullif(fields[list_position(header, 'arrival_time')], ''), '^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])$', 1) AS INTEGER) * 3600 + try_cast(regexp_extract(nullif(fields[list_position(header, 'arrival_time')], ''), '^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])$', 2) AS INTEGER) * 60 + try_cast(regexp_extract(nullif(fields[list_position(header, 'arrival_time')], ''), '^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])$', 3) AS INTEGER)) END AS arrival_time,
    CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'departure_time')], ''), '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') THEN TIMESTAMP '1970-01-01 00:00:00' + to_seconds(try_cast(regexp_extract(nullif(fields[list_position(header, 'departure_time')], ''), '^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])$', 1) AS INTEGER) * 3600 + try_cast(regexp_extract(nullif(fields[list_position(header, 'departure_time')], ''), '^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])$', 2) AS INTEGER) * 60 + try_cast(regexp_extract(nullif(fields[list_position(header, 'departure_time')], ''), '^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])$', 3) AS INTEGER)) END AS departure_time,
    nullif(fields[list_position(header, 'stop_id')], '') AS stop_id,
    CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'stop_sequence')], ''), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(nullif(fields[list_position(header, 'stop_sequence')], '')) AS INTEGER) END AS stop_sequence,
    nullif(fields[list_position(header, 'stop_headsign')], '') AS stop_headsign,
    CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'pickup_type')], ''), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(nullif(fields[list_position(header, 'pickup_type')], '')) AS INTEGER) END AS pickup_type,
    CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'drop_off_type')], ''), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(nullif(fields[list_position(header, 'drop_off_type')], '')) AS INTEGER) END AS drop_off_type,
    CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'shape_dist_traveled')], ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(nullif(fields[list_position(header, 'shape_dist_traveled')], '') AS DOUBLE) END AS shape_dist_traveled
FROM headed WHERE file_name = 'stop_times.txt'
