SELECT
    origin_airport,
    CAST(scheduled_departure AS DATE) AS window_date,
    count(*) AS reports,
    count(*) FILTER (cancelled = 1) AS cancelled_count,
    count(*) FILTER (departure_delay > 1000) AS long_delay_count,
    avg(departure_delay) AS avg_delay,
    max(departure_delay) AS max_delay
FROM (SELECT DISTINCT * FROM flights)
WHERE loaded_at <= scheduled_departure + INTERVAL 48 HOUR
GROUP BY ALL
