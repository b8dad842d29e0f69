-- Typed frequencies.txt of every feed, columns by header name.
SELECT feed_id,
    nullif(fields[list_position(header, 'trip_id')], '') AS trip_id,
    CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'start_time')], ''), '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') THEN TIMESTAMP '1970-01-01 00:00:00' + to_seconds(try_cast(regexp_extract(nullif(fields[list_position(header, 'start_time')], ''), '^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])$', 1) AS INTEGER) * 3600 + try_cast(regexp_extract(nullif(fields[list_position(header, 'start_time')], ''), '^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])$', 2) AS INTEGER) * 60 + try_cast(regexp_extract(nullif(fields[list_position(header, 'start_time')], ''), '^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])$', 3) AS INTEGER)) END AS start_time,
    CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'end_time')], ''), '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') THEN TIMESTAMP '1970-01-01 00:00:00' + to_seconds(try_cast(regexp_extract(nullif(fields[list_position(header, 'end_time')], ''), '^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])$', 1) AS INTEGER) * 3600 + try_cast(regexp_extract(nullif(fields[list_position(header, 'end_time')], ''), '^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])$', 2) AS INTEGER) * 60 + try_cast(regexp_extract(nullif(fields[list_position(header, 'end_time')], ''), '^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])$', 3) AS INTEGER)) END AS end_time,
    CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'headway_secs')], ''), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(nullif(fields[list_position(header, 'headway_secs')], '')) AS INTEGER) END AS headway_secs,
    CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'exact_times')], ''), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(nullif(fields[list_position(header, 'exact_times')], '')) AS INTEGER) END AS exact_times
FROM headed WHERE file_name = 'frequencies.txt'
