-- Observed stops missing from the cleaned stop list, and listed stops never observed.
WITH observed AS (SELECT DISTINCT line, stop FROM timetable_actual WHERE line IS NOT NULL AND stop IS NOT NULL),
listed AS (SELECT DISTINCT line, bdgeo AS stop FROM operator_stops WHERE line IS NOT NULL AND bdgeo > 0)
SELECT coalesce(o.line, l.line) AS line, coalesce(o.stop, l.stop) AS stop,
    CASE WHEN l.stop IS NULL THEN 'unlisted' ELSE 'unpolled' END AS status
FROM observed o FULL JOIN listed l ON o.line = l.line AND o.stop = l.stop
WHERE o.stop IS NULL OR l.stop IS NULL
