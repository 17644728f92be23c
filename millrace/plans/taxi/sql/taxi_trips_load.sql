-- uses: taxi_records.sql
SELECT line_id, month, pickup_at, payment_type, pickup_zone, trip_distance, fare_amount, tip_amount
FROM taxi_records
WHERE reason IS NULL
