SELECT origin_airport, destination_airport, count(*) AS estimated_flights
FROM flights
WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL
GROUP BY origin_airport, destination_airport
QUALIFY 1000 * count(*) >= 3 * sum(count(*)) OVER ()
