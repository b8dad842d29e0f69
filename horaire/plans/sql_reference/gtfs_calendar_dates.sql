-- Typed calendar_dates.txt of every feed, columns by header name.
SELECT feed_id,
    nullif(fields[list_position(header, 'service_id')], '') AS service_id,
    CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'date')], ''), '[0-9]{8}') THEN try_strptime(nullif(fields[list_position(header, 'date')], ''), '%Y%m%d')::DATE END AS date,
    CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'exception_type')], ''), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(nullif(fields[list_position(header, 'exception_type')], '')) AS INTEGER) END AS exception_type
FROM headed WHERE file_name = 'calendar_dates.txt'
