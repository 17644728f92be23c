SELECT
    a.iata_code,
    CAST(row_number() OVER (
        PARTITION BY a.iata_code ORDER BY count(f.tail_number) DESC, f.origin_airport, f.destination_airport
    ) AS INTEGER) AS "rank",
    a.airline AS airline_name,
    f.origin_airport,
    f.destination_airport,
    o.airport AS origin_name,
    d.airport AS destination_name,
    count(f.tail_number) AS tail_count,
    avg(f.air_time) AS avg_air_time
FROM flights f
JOIN airlines a ON a.iata_code = f.airline
JOIN airports o ON o.iata_code = f.origin_airport
JOIN airports d ON d.iata_code = f.destination_airport
GROUP BY a.iata_code, a.airline, f.origin_airport, f.destination_airport, o.airport, d.airport
QUALIFY "rank" <= 10
