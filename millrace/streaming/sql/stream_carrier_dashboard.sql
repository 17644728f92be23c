-- uses: ../../plans/flights/sql/current_flights.sql
SELECT
    a.airline AS airline_name,
    count(*) FILTER (diverted = 0 AND cancelled = 0) AS correct_count,
    count(*) FILTER (diverted = 1) AS diverted_count,
    count(*) FILTER (cancelled = 1) AS cancelled_count,
    avg(distance) AS avg_distance,
    avg(air_time) AS avg_air_time
FROM current_flights f
JOIN airlines a ON a.iata_code = f.airline
GROUP BY a.airline
