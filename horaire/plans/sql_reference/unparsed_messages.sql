-- Tokens that are neither predictions nor notices.
SELECT poll_id, stamp, direction, message, next FROM unparsed
