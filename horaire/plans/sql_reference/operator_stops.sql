-- The stop list cleaned: text trimmed of characters at or below U+0020, integers strictly parsed.
SELECT
    CASE WHEN regexp_full_match(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+')
         THEN try_cast(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS line,
    regexp_replace(Name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS stop_name,
    regexp_replace(Direction, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS dir,
    CASE WHEN regexp_full_match(regexp_replace(latitud, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+')
         THEN try_cast(regexp_replace(latitud, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS latLambert,
    CASE WHEN regexp_full_match(regexp_replace(longitud, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+')
         THEN try_cast(regexp_replace(longitud, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS lonLambert,
    CASE WHEN regexp_full_match(regexp_replace(BDGEOstop, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+')
         THEN try_cast(regexp_replace(BDGEOstop, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS bdgeo
FROM line_stops
