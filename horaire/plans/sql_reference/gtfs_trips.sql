-- Typed trips.txt of every feed, columns by header name.
SELECT feed_id,
    nullif(fields[list_position(header, 'route_id')], '') AS route_id,
    nullif(fields[list_position(header, 'service_id')], '') AS service_id,
    nullif(fields[list_position(header, 'trip_id')], '') AS trip_id,
    nullif(fields[list_position(header, 'trip_headsign')], '') AS trip_headsign,
    nullif(fields[list_position(header, 'trip_short_name')], '') AS trip_short_name,
    CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'direction_id')], ''), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(nullif(fields[list_position(header, 'direction_id')], '')) AS INTEGER) END AS direction_id,
    nullif(fields[list_position(header, 'block_id')], '') AS block_id,
    nullif(fields[list_position(header, 'shape_id')], '') AS shape_id,
    CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'wheelchair_accessible')], ''), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(nullif(fields[list_position(header, 'wheelchair_accessible')], '')) AS INTEGER) END AS wheelchair_accessible
FROM headed WHERE file_name = 'trips.txt'
