-- Stages of the poll parse as CTEs: line rule, key and payload split, slots, token decoding.
WITH lines AS (
    SELECT poll_id, route_code, received_at, text, regexp_replace(text, '\r$', '') AS t FROM poll_lines
), shaped AS (
    SELECT *,
        regexp_full_match(t, '[0-9]+-[0-9]+-[0-9]+;[0-9]+:[0-9]+;[0-9_]*;.*', 's') AS ok_shape,
        try_cast(regexp_extract(t, '^([0-9]+)-', 1) AS INTEGER) AS y,
        try_cast(regexp_extract(t, '^[0-9]+-([0-9]+)-', 1) AS INTEGER) AS mo,
        try_cast(regexp_extract(t, '^[0-9]+-[0-9]+-([0-9]+);', 1) AS INTEGER) AS d,
        try_cast(regexp_extract(t, '^[^;]*;([0-9]+):', 1) AS INTEGER) AS h,
        try_cast(regexp_extract(t, '^[^;]*;[0-9]+:([0-9]+);', 1) AS INTEGER) AS mi,
        regexp_extract(t, '^[^;]*;[^;]*;([0-9_]*);', 1) AS k,
        regexp_extract(t, '^[^;]*;[^;]*;[0-9_]*;(.*)$', 1, 's') AS payload
    FROM lines
), classified AS (
    SELECT poll_id, route_code, received_at, text, k, payload,
        CASE WHEN ok_shape THEN try(make_timestamp(y, mo, d, h, mi, 0.0)) END AS stamp,
        CASE WHEN NOT ok_shape THEN 'bad_shape'
             WHEN try(make_timestamp(y, mo, d, h, mi, 0.0)) IS NULL THEN 'bad_date' END AS reason
    FROM shaped
), keyed AS (
    SELECT poll_id, route_code, received_at, stamp, k AS key, payload,
        string_split(rtrim(k, '_'), '_') AS parts,
        len(string_split(rtrim(k, '_'), '_')) - 1 AS n_stops,
        CASE WHEN regexp_replace(payload, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' THEN ['']
             WHEN rtrim(regexp_replace(payload, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '|') = '' THEN []::VARCHAR[]
             ELSE string_split(rtrim(regexp_replace(payload, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '|'), '|')
        END AS tokens
    FROM classified WHERE reason IS NULL
), placeholders AS (
    SELECT poll_id, route_code, received_at, stamp, try_cast(parts[1] AS INTEGER) AS line FROM keyed WHERE n_stops = 0
), slots AS (
    SELECT poll_id, route_code, received_at, stamp, try_cast(parts[1] AS INTEGER) AS line,
        try_cast(parts[2 + i // 2] AS INTEGER) AS stop, (i // 2)::INTEGER AS stop_index, i % 2 = 1 AS next,
        tokens[i + 1] AS token
    FROM (SELECT *, unnest(range(least(len(tokens), 2 * n_stops))) AS i FROM keyed WHERE n_stops > 0)
), decoded AS (
    SELECT *,
        regexp_replace(token, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tok,
        regexp_extract(regexp_replace(token, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
            '^"*null\s*null\s*([AR])\s*([0-9]+)\s*(-?[0-9]+|A l''arret|A l''approche)[\smn]*$',
            ['dir', 'digits', 'wait']) AS pr,
        regexp_extract(regexp_replace(token, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
            '^"*null\s*null\s*([AR])\s*null\s*(ARRET NON DESSERVI|ARRET REPORTE|BUS SUIVANT DEVIE|DERNIER PASSAGE|DEVIATION|NON COMMENCE|PAS DE SERVICE|PERTURBATIONS|PREMIER PASSAGE|SERVICE|SERVICE TERMINE|\.+|INFO INDISPO\s*\.+)$',
            ['dir', 'status']) AS nt
    FROM slots
), predictions AS (
    SELECT poll_id, stamp, line, stop, pr.dir AS direction,
        CASE WHEN length(pr.digits) = 12 THEN try(strptime(pr.digits, '%Y%m%d%H%M')) END AS arrival_time,
        CASE WHEN pr.wait IN ('A l''arret', 'A l''approche') THEN 0 ELSE try_cast(pr.wait AS INTEGER) END AS delay,
        next
    FROM decoded WHERE pr.dir <> ''
), notices AS (
    SELECT poll_id, stamp, line, stop, nt.dir AS direction, nt.status AS message, next
    FROM decoded WHERE pr.dir = '' AND nt.dir <> ''
), unparsed AS (
    SELECT poll_id, stamp, 'error' AS direction, tok AS message, next
    FROM decoded WHERE pr.dir = '' AND nt.dir = ''
), timetable_actual AS (
    SELECT stamp, line, NULL::INTEGER AS stop, NULL::VARCHAR AS direction, NULL::TIMESTAMP AS arrival_time,
        NULL::INTEGER AS delay, NULL::VARCHAR AS message, false AS next FROM placeholders
    UNION ALL SELECT stamp, line, stop, direction, arrival_time, delay, NULL, next FROM predictions
    UNION ALL SELECT stamp, line, stop, direction, NULL, NULL, message, next FROM notices
    UNION ALL SELECT stamp, NULL, NULL, direction, NULL, NULL, message, next FROM unparsed
), timetable_rows AS (
    SELECT poll_id, received_at, stamp, line, NULL::INTEGER AS stop, NULL::VARCHAR AS direction,
        NULL::TIMESTAMP AS arrival_time, NULL::INTEGER AS delay, NULL::VARCHAR AS message, false AS next FROM placeholders
    UNION ALL SELECT p.poll_id, s.received_at, p.stamp, p.line, p.stop, p.direction, p.arrival_time, p.delay, NULL, p.next
        FROM predictions p JOIN (SELECT DISTINCT poll_id, received_at FROM poll_lines) s USING (poll_id)
    UNION ALL SELECT n.poll_id, s.received_at, n.stamp, n.line, n.stop, n.direction, NULL, NULL, n.message, n.next
        FROM notices n JOIN (SELECT DISTINCT poll_id, received_at FROM poll_lines) s USING (poll_id)
    UNION ALL SELECT u.poll_id, s.received_at, u.stamp, NULL, NULL, u.direction, NULL, NULL, u.message, u.next
        FROM unparsed u JOIN (SELECT DISTINCT poll_id, received_at FROM poll_lines) s USING (poll_id)
), copies AS (
    SELECT poll_id, count(*) AS n_copies FROM poll_lines GROUP BY poll_id
), rows_once AS (
    -- Rows of one copy of each response: copies are identical, so each distinct row's count divides evenly.
    SELECT r.* EXCLUDE (m, n_copies) FROM (
        SELECT t.*, c.n_copies FROM (
            SELECT poll_id, received_at, stamp, line, stop, direction, arrival_time, delay, message, next, count(*) AS m
            FROM timetable_rows GROUP BY ALL) t JOIN copies c USING (poll_id)
    ) r, unnest(range(CAST(r.m / r.n_copies AS BIGINT)))
)
