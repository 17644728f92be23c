SELECT
    a.airline AS airline_name,
    count(*) FILTER (diverted = 0 AND cancelled = 0) AS correct_count,
    count(*) FILTER (diverted = 1) AS diverted_count,
    count(*) FILTER (cancelled = 1) AS cancelled_count,
    avg(distance) AS avg_distance,
    avg(air_time) AS avg_air_time,
    count(*) FILTER (cancellation_reason = 'A') AS airline_issue_count,
    count(*) FILTER (cancellation_reason = 'B') AS weather_issue_count,
    count(*) FILTER (cancellation_reason = 'C') AS nas_issue_count,
    count(*) FILTER (cancellation_reason = 'D') AS security_issue_count
FROM flights f
JOIN airlines a ON a.iata_code = f.airline
GROUP BY a.airline
