SELECT
    origin_airport,
    avg(departure_delay) AS avg_delay,
    min(departure_delay) AS min_delay,
    max(departure_delay) AS max_delay,
    CASE
        WHEN count(DISTINCT day_of_week) > 1
            AND count(DISTINCT departure_delay) FILTER (day_of_week IS NOT NULL) > 1
        THEN corr(departure_delay, day_of_week)
    END AS corr_delay2day_of_week
FROM flights
WHERE departure_delay > 1000
GROUP BY origin_airport
