SELECT
    f.airline AS airline_name,
    f.tail_number,
    o.country AS origin_country,
    o.airport AS origin_airport_name,
    o.latitude AS origin_latitude,
    o.longitude AS origin_longitude,
    d.country AS destination_country,
    d.airport AS destination_airport_name,
    d.latitude AS destination_latitude,
    d.longitude AS destination_longitude
FROM flights f
JOIN airlines a ON a.iata_code = f.airline
JOIN airports o ON o.iata_code = f.origin_airport
JOIN airports d ON d.iata_code = f.destination_airport
