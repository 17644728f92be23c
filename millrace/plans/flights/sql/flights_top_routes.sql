SELECT origin_airport, destination_airport, count(tail_number) AS tail_count, avg(air_time) AS avg_air_time
FROM flights
GROUP BY origin_airport, destination_airport
ORDER BY tail_count DESC, origin_airport NULLS FIRST, destination_airport NULLS FIRST
LIMIT 10
