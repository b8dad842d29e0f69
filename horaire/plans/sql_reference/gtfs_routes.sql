-- Typed routes.txt of every feed, columns by header name.
SELECT feed_id,
    nullif(fields[list_position(header, 'route_id')], '') AS route_id,
    nullif(fields[list_position(header, 'agency_id')], '') AS agency_id,
    nullif(fields[list_position(header, 'route_short_name')], '') AS route_short_name,
    nullif(fields[list_position(header, 'route_long_name')], '') AS route_long_name,
    nullif(fields[list_position(header, 'route_desc')], '') AS route_desc,
    CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'route_type')], ''), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(nullif(fields[list_position(header, 'route_type')], '')) AS INTEGER) END AS route_type,
    nullif(fields[list_position(header, 'route_url')], '') AS route_url,
    nullif(fields[list_position(header, 'route_color')], '') AS route_color,
    nullif(fields[list_position(header, 'route_text_color')], '') AS route_text_color
FROM headed WHERE file_name = 'routes.txt'
