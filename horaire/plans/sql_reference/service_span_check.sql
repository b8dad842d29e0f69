-- First and last planned calls against first and last observed passages.
SELECT coalesce(p.line, o.line) AS line, coalesce(p.direction, o.direction) AS direction,
    p.first_planned, p.last_planned, o.first_observed, o.last_observed
FROM (SELECT line, direction, min(scheduled_time) AS first_planned, max(scheduled_time) AS last_planned
      FROM mapped_schedule WHERE scheduled_time IS NOT NULL AND line IS NOT NULL AND direction IS NOT NULL GROUP BY ALL) p
FULL JOIN (SELECT line, direction, min(observed_time) AS first_observed, max(observed_time) AS last_observed
           FROM observed_passages GROUP BY ALL) o
  ON p.line = o.line AND p.direction = o.direction
