SELECT * FROM flights
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY loaded_at DESC) = 1
