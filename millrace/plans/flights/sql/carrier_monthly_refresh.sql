-- uses: current_flights.sql
SELECT
    a.iata_code,
    strftime(f.scheduled_departure, '%Y-%m') AS month,
    a.airline AS airline_name,
    count(*) AS flight_count,
    count(*) FILTER (diverted = 0 AND cancelled = 0) AS correct_count,
    count(*) FILTER (diverted = 1) AS diverted_count,
    count(*) FILTER (cancelled = 1) AS cancelled_count,
    avg(departure_delay) AS avg_delay
FROM current_flights f
JOIN airlines a ON a.iata_code = f.airline
WHERE f.scheduled_departure IS NOT NULL
GROUP BY ALL
