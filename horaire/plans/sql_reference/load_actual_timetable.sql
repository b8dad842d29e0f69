-- The observation table: one row per placeholder (stop-less key) or per kept stop message.
SELECT * FROM timetable_actual
