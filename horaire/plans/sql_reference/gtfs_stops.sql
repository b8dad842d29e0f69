-- Typed stops.txt of every feed, columns by header name.
SELECT feed_id,
    nullif(fields[list_position(header, 'stop_id')], '') AS stop_id,
    nullif(fields[list_position(header, 'stop_code')], '') AS stop_code,
    nullif(fields[list_position(header, 'stop_name')], '') AS stop_name,
    nullif(fields[list_position(header, 'stop_desc')], '') AS stop_desc,
    CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'stop_lat')], ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(nullif(fields[list_position(header, 'stop_lat')], '') AS DOUBLE) END AS stop_lat,
    CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'stop_lon')], ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(nullif(fields[list_position(header, 'stop_lon')], '') AS DOUBLE) END AS stop_lon,
    nullif(fields[list_position(header, 'zone_id')], '') AS zone_id,
    nullif(fields[list_position(header, 'stop_url')], '') AS stop_url,
    CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'location_type')], ''), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(nullif(fields[list_position(header, 'location_type')], '')) AS INTEGER) END AS location_type,
    nullif(fields[list_position(header, 'parent_station')], '') AS parent_station,
    nullif(fields[list_position(header, 'stop_timezone')], '') AS stop_timezone,
    CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'wheelchair_boarding')], ''), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(nullif(fields[list_position(header, 'wheelchair_boarding')], '')) AS INTEGER) END AS wheelchair_boarding
FROM headed WHERE file_name = 'stops.txt'
