-- One placeholder per well-formed poll whose key names no stop.
SELECT poll_id, stamp, line FROM placeholders
