-- Typed transfers.txt of every feed, columns by header name.
SELECT feed_id,
    nullif(fields[list_position(header, 'from_stop_id')], '') AS from_stop_id,
    nullif(fields[list_position(header, 'to_stop_id')], '') AS to_stop_id,
    CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'transfer_type')], ''), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(nullif(fields[list_position(header, 'transfer_type')], '')) AS INTEGER) END AS transfer_type,
    CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'min_transfer_time')], ''), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(nullif(fields[list_position(header, 'min_transfer_time')], '')) AS INTEGER) END AS min_transfer_time
FROM headed WHERE file_name = 'transfers.txt'
