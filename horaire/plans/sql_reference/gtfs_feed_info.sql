-- Typed feed_info.txt of every feed, columns by header name.
SELECT feed_id,
    nullif(fields[list_position(header, 'feed_publisher_name')], '') AS feed_publisher_name,
    nullif(fields[list_position(header, 'feed_publisher_url')], '') AS feed_publisher_url,
    nullif(fields[list_position(header, 'feed_lang')], '') AS feed_lang,
    CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'feed_start_date')], ''), '[0-9]{8}') THEN try_strptime(nullif(fields[list_position(header, 'feed_start_date')], ''), '%Y%m%d')::DATE END AS feed_start_date,
    CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'feed_end_date')], ''), '[0-9]{8}') THEN try_strptime(nullif(fields[list_position(header, 'feed_end_date')], ''), '%Y%m%d')::DATE END AS feed_end_date,
    nullif(fields[list_position(header, 'feed_version')], '') AS feed_version
FROM headed WHERE file_name = 'feed_info.txt'
