-- Each distinct planned call with its mutually nearest passage within 15 minutes.
WITH calls AS (SELECT DISTINCT * FROM mapped_schedule),
pairs AS (
    SELECT c.*, p.passage, p.observed_time, abs(epoch(p.observed_time) - epoch(c.scheduled_time)) AS gap
    FROM calls c JOIN observed_passages p
      ON p.line = c.line AND p.direction = c.direction AND p.stop = c.stop
     AND abs(epoch(p.observed_time) - epoch(c.scheduled_time)) <= 900
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY feed_id, service_date, trip_id, line, direction, stop_sequence, stop_id, stop,
                           scheduled_time ORDER BY gap, observed_time, passage) AS call_rank,
        row_number() OVER (PARTITION BY line, direction, stop, passage
                           ORDER BY gap, scheduled_time, trip_id, stop_sequence, feed_id, service_date, stop_id) AS passage_rank
    FROM pairs
)
SELECT c.feed_id, c.service_date, c.trip_id, c.line, c.direction, c.stop_sequence, c.stop_id, c.stop, c.scheduled_time,
    m.observed_time, CAST(epoch(m.observed_time) - epoch(c.scheduled_time) AS BIGINT) AS deviation_s
FROM calls c LEFT JOIN (SELECT * FROM ranked WHERE call_rank = 1 AND passage_rank = 1) m
  ON m.feed_id = c.feed_id AND m.service_date = c.service_date AND m.trip_id = c.trip_id
 AND m.line IS NOT DISTINCT FROM c.line AND m.direction IS NOT DISTINCT FROM c.direction
 AND m.stop_sequence IS NOT DISTINCT FROM c.stop_sequence AND m.stop_id IS NOT DISTINCT FROM c.stop_id
 AND m.stop IS NOT DISTINCT FROM c.stop AND m.scheduled_time IS NOT DISTINCT FROM c.scheduled_time
