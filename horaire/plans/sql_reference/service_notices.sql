-- Status notice tokens decoded.
SELECT poll_id, stamp, line, stop, direction, message, next FROM notices
