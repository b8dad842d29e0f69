-- Typed shapes.txt of every feed, columns by header name.
SELECT feed_id,
    nullif(fields[list_position(header, 'shape_id')], '') AS shape_id,
    CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'shape_pt_lat')], ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(nullif(fields[list_position(header, 'shape_pt_lat')], '') AS DOUBLE) END AS shape_pt_lat,
    CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'shape_pt_lon')], ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(nullif(fields[list_position(header, 'shape_pt_lon')], '') AS DOUBLE) END AS shape_pt_lon,
    CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'shape_pt_sequence')], ''), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(nullif(fields[list_position(header, 'shape_pt_sequence')], '')) AS BIGINT) END AS shape_pt_sequence,
    CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'shape_dist_traveled')], ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(nullif(fields[list_position(header, 'shape_dist_traveled')], '') AS DOUBLE) END AS shape_dist_traveled
FROM headed WHERE file_name = 'shapes.txt'
