-- uses: current_flights.sql
SELECT * FROM current_flights
