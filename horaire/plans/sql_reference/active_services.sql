-- Services running on each date of 2017-11-27..2017-12-10 from calendars and exceptions.
SELECT DISTINCT feed_id, service_id, service_date FROM (
    SELECT c.feed_id, c.service_id, CAST(d.d AS DATE) AS service_date
    FROM gtfs_calendar c
    JOIN (SELECT unnest(generate_series(TIMESTAMP '2017-11-27', TIMESTAMP '2017-12-10', INTERVAL 1 DAY)) AS d) d
      ON CAST(d.d AS DATE) BETWEEN c.start_date AND c.end_date
    WHERE c.service_id IS NOT NULL
      AND [c.monday, c.tuesday, c.wednesday, c.thursday, c.friday, c.saturday, c.sunday][isodow(d.d)] = 1
    UNION
    SELECT feed_id, service_id, date FROM gtfs_calendar_dates
    WHERE exception_type = 1 AND service_id IS NOT NULL AND date BETWEEN DATE '2017-11-27' AND DATE '2017-12-10'
) a
WHERE NOT EXISTS (
    SELECT 1 FROM gtfs_calendar_dates x
    WHERE x.feed_id = a.feed_id AND x.service_id = a.service_id AND x.date = a.service_date AND x.exception_type = 2
)
