-- Poll-log quality per requested line and hour of receipt.
SELECT q.route_code, q.hour_start, q.n_rows, q.n_dropped,
    coalesce(p.n, 0) AS n_placeholders, coalesce(pr.n, 0) AS n_predictions,
    coalesce(nt.n, 0) AS n_notices, coalesce(u.n, 0) AS n_errors
FROM (SELECT route_code, date_trunc('hour', received_at) AS hour_start, count(*) AS n_rows,
        count(*) FILTER (WHERE reason IS NOT NULL) AS n_dropped
      FROM classified GROUP BY ALL) q
LEFT JOIN (SELECT route_code, date_trunc('hour', received_at) AS h, count(*) AS n FROM placeholders GROUP BY ALL) p
    ON q.route_code IS NOT DISTINCT FROM p.route_code AND q.hour_start = p.h
LEFT JOIN (SELECT s.route_code, date_trunc('hour', s.received_at) AS h, count(*) AS n FROM decoded s
           WHERE s.pr.dir <> '' GROUP BY ALL) pr
    ON q.route_code IS NOT DISTINCT FROM pr.route_code AND q.hour_start = pr.h
LEFT JOIN (SELECT s.route_code, date_trunc('hour', s.received_at) AS h, count(*) AS n FROM decoded s
           WHERE s.pr.dir = '' AND s.nt.dir <> '' GROUP BY ALL) nt
    ON q.route_code IS NOT DISTINCT FROM nt.route_code AND q.hour_start = nt.h
LEFT JOIN (SELECT s.route_code, date_trunc('hour', s.received_at) AS h, count(*) AS n FROM decoded s
           WHERE s.pr.dir = '' AND s.nt.dir = '' GROUP BY ALL) u
    ON q.route_code IS NOT DISTINCT FROM u.route_code AND q.hour_start = u.h
