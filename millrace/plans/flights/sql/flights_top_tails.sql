SELECT tail_number, count(*) AS "count"
FROM flights
WHERE tail_number IS NOT NULL
GROUP BY tail_number
ORDER BY count(*) DESC, tail_number
LIMIT 10
