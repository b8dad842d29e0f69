-- Names of the distinct stops observed on each line.
SELECT DISTINCT o.line, o.stop, s.stop_name
FROM (SELECT DISTINCT line, stop FROM timetable_actual WHERE line IS NOT NULL AND stop IS NOT NULL) o
JOIN operator_stops s ON s.line = o.line AND s.bdgeo = o.stop
