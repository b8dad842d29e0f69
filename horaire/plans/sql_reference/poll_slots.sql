-- Each named stop paired with its kept message tokens.
SELECT poll_id, stamp, line, stop, stop_index, next, token FROM slots
