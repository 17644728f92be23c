WITH counts AS (
    SELECT
        count(*) AS row_count,
        count(*) FILTER (tail_number IS NULL) AS complete_tail_number,
        count(*) FILTER (a.iata_code IS NULL) AS known_airline,
        count(*) FILTER (o.iata_code IS NULL) AS known_origin,
        count(*) FILTER (d.iata_code IS NULL) AS known_destination,
        count(*) FILTER (day_of_week < 1 OR day_of_week > 7) AS valid_weekday,
        count(*) FILTER (air_time < 0) AS non_negative_air_time,
        count(*) FILTER (cancellation_reason NOT IN ('A', 'B', 'C', 'D')) AS valid_reason,
        count(*) FILTER (cancelled = 1 AND cancellation_reason IS NULL) AS reason_if_cancelled,
        count(*) FILTER (diverted = 1 AND cancelled = 1) AS single_outcome,
        count(*) FILTER (versions > 1) AS unique_flight_id
    FROM (SELECT *, count(*) OVER (PARTITION BY flight_id) AS versions FROM flights) f
    LEFT JOIN airlines a ON a.iata_code = f.airline
    LEFT JOIN airports o ON o.iata_code = f.origin_airport
    LEFT JOIN airports d ON d.iata_code = f.destination_airport
)
SELECT
    rule,
    violations,
    (row_count - violations) / nullif(row_count, 0) AS compliance,
    CASE WHEN violations = 0 THEN 'Success' ELSE 'Failure' END AS status
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (row_count)) INTO NAME rule VALUE violations)
