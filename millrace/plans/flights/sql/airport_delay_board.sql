-- uses: current_flights.sql
SELECT
    a.iata_code,
    CAST(a.weekday AS INTEGER) AS day_of_week,
    a.airport,
    a.country,
    count(f.flight_id) AS departures,
    count(*) FILTER (f.cancelled = 1) AS cancelled_count,
    count(*) FILTER (f.departure_delay > 1000) AS long_delay_count,
    avg(f.departure_delay) AS avg_delay,
    min(f.departure_delay) AS min_delay,
    max(f.departure_delay) AS max_delay
FROM (SELECT *, unnest(generate_series(1, 7)) AS weekday FROM airports) a
LEFT JOIN current_flights f ON f.origin_airport = a.iata_code AND f.day_of_week = a.weekday
GROUP BY a.iata_code, a.weekday, a.airport, a.country
