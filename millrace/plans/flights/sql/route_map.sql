-- uses: current_flights.sql
SELECT
    f.origin_airport,
    f.destination_airport,
    o.latitude AS origin_latitude,
    o.longitude AS origin_longitude,
    d.latitude AS destination_latitude,
    d.longitude AS destination_longitude,
    count(*) AS flight_count,
    count(DISTINCT f.airline) AS carriers,
    first(f.airline ORDER BY f.carrier_flights DESC, f.airline) FILTER (f.airline IS NOT NULL) AS top_airline,
    avg(f.air_time) AS avg_air_time
FROM (
    SELECT *, count(*) OVER (PARTITION BY origin_airport, destination_airport, airline) AS carrier_flights
    FROM current_flights
) f
JOIN airports o ON o.iata_code = f.origin_airport
JOIN airports d ON d.iata_code = f.destination_airport
GROUP BY ALL
