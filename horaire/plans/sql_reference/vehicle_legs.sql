-- Each passage linked to the earliest passage at the next stop 0 to 15 minutes later.
SELECT line, direction, stop, passage, to_stop, to_passage, travel_min FROM (
    SELECT a.line, a.direction, a.stop, a.passage, b.stop AS to_stop, b.passage AS to_passage,
        CAST(floor((epoch(b.observed_time) - epoch(a.observed_time)) / 60) AS INTEGER) AS travel_min,
        row_number() OVER (PARTITION BY a.line, a.direction, a.stop, a.passage ORDER BY b.observed_time, b.passage) AS rn
    FROM observed_passages a
    JOIN stop_order oa ON oa.line = a.line AND oa.direction = a.direction AND oa.stop = a.stop
    JOIN stop_order ob ON ob.line = a.line AND ob.direction = a.direction AND ob.position = oa.position + 1
    JOIN observed_passages b ON b.line = a.line AND b.direction = a.direction AND b.stop = ob.stop
     AND epoch(b.observed_time) - epoch(a.observed_time) BETWEEN 0 AND 900
) WHERE rn = 1
