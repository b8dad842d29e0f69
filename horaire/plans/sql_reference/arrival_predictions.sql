-- Prediction tokens decoded.
SELECT poll_id, stamp, line, stop, direction, arrival_time, delay, next FROM predictions
