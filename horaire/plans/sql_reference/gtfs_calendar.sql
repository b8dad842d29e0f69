-- Typed calendar.txt of every feed, columns by header name.
SELECT feed_id,
    nullif(fields[list_position(header, 'service_id')], '') AS service_id,
    CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'monday')], ''), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(nullif(fields[list_position(header, 'monday')], '')) AS INTEGER) END AS monday,
    CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'tuesday')], ''), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(nullif(fields[list_position(header, 'tuesday')], '')) AS INTEGER) END AS tuesday,
    CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'wednesday')], ''), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(nullif(fields[list_position(header, 'wednesday')], '')) AS INTEGER) END AS wednesday,
    CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'thursday')], ''), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(nullif(fields[list_position(header, 'thursday')], '')) AS INTEGER) END AS thursday,
    CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'friday')], ''), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(nullif(fields[list_position(header, 'friday')], '')) AS INTEGER) END AS friday,
    CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'saturday')], ''), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(nullif(fields[list_position(header, 'saturday')], '')) AS INTEGER) END AS saturday,
    CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'sunday')], ''), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(nullif(fields[list_position(header, 'sunday')], '')) AS INTEGER) END AS sunday,
    CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'start_date')], ''), '[0-9]{8}') THEN try_strptime(nullif(fields[list_position(header, 'start_date')], ''), '%Y%m%d')::DATE END AS start_date,
    CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'end_date')], ''), '[0-9]{8}') THEN try_strptime(nullif(fields[list_position(header, 'end_date')], ''), '%Y%m%d')::DATE END AS end_date
FROM headed WHERE file_name = 'calendar.txt'
