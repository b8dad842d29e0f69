-- Stop order per line and direction from the dated trip with the most mapped calls.
WITH mapped AS (SELECT * FROM mapped_schedule WHERE line IS NOT NULL AND direction IS NOT NULL AND stop IS NOT NULL),
best AS (
    SELECT line, direction, trip_id, service_date FROM (
        SELECT line, direction, trip_id, service_date,
            row_number() OVER (PARTITION BY line, direction ORDER BY count(*) DESC, trip_id, service_date) AS rn
        FROM mapped GROUP BY line, direction, trip_id, service_date) WHERE rn = 1
)
SELECT line, direction, CAST(row_number() OVER (PARTITION BY line, direction ORDER BY seq, stop) - 1 AS INTEGER) AS position, stop
FROM (
    SELECT m.line, m.direction, m.stop, min(m.stop_sequence) AS seq
    FROM mapped m JOIN best b USING (line, direction, trip_id, service_date) GROUP BY ALL
)
