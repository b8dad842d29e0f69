-- The 20 most frequent unparsed texts, ties by text.
SELECT CAST(row_number() OVER (ORDER BY n DESC, message) AS INTEGER) AS rank, message, n
FROM (SELECT message, count(*) AS n FROM unparsed GROUP BY message)
ORDER BY n DESC, message LIMIT 20
