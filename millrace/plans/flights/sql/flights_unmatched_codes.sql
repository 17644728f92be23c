SELECT
    role,
    code,
    count(*) AS flight_rows,
    CAST(min(scheduled_departure) AS DATE) AS first_date,
    CAST(max(scheduled_departure) AS DATE) AS last_date
FROM (
    SELECT 'airline' AS role, f.airline AS code, scheduled_departure
    FROM flights f ANTI JOIN airlines a ON a.iata_code = f.airline
    UNION ALL
    SELECT 'origin', origin_airport, scheduled_departure
    FROM flights ANTI JOIN airports ON iata_code = origin_airport
    UNION ALL
    SELECT 'destination', destination_airport, scheduled_departure
    FROM flights ANTI JOIN airports ON iata_code = destination_airport
)
GROUP BY role, code
