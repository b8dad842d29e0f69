-- Typed fare_attributes.txt of every feed, columns by header name.
SELECT feed_id,
    nullif(fields[list_position(header, 'fare_id')], '') AS fare_id,
    CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'price')], ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(nullif(fields[list_position(header, 'price')], '') AS DOUBLE) END AS price,
    nullif(fields[list_position(header, 'currency_type')], '') AS currency_type,
    CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'payment_method')], ''), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(nullif(fields[list_position(header, 'payment_method')], '')) AS INTEGER) END AS payment_method,
    CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'transfers')], ''), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(nullif(fields[list_position(header, 'transfers')], '')) AS INTEGER) END AS transfers,
    CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'transfer_duration')], ''), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(nullif(fields[list_position(header, 'transfer_duration')], '')) AS INTEGER) END AS transfer_duration
FROM headed WHERE file_name = 'fare_attributes.txt'
