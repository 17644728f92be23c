-- uses: current_flights.sql
SELECT
    tail_number,
    strftime(scheduled_departure, '%Y-%m') AS month,
    count(*) AS flight_count,
    count(*) FILTER (completed) AS completed_count,
    CAST(coalesce(sum(air_time) FILTER (completed), 0) AS BIGINT) AS air_minutes,
    CAST(coalesce(sum(distance) FILTER (completed), 0) AS BIGINT) AS miles,
    count(DISTINCT CAST(scheduled_departure AS DATE)) FILTER (completed) AS active_days
FROM (SELECT *, diverted = 0 AND cancelled = 0 AS completed FROM current_flights)
WHERE tail_number IS NOT NULL AND scheduled_departure IS NOT NULL
GROUP BY ALL
