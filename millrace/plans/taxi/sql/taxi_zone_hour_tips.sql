-- uses: taxi_records.sql
SELECT
    pickup_zone,
    CAST(hour(pickup_at) AS INTEGER) AS pickup_hour,
    count(*) AS trips,
    count(*) FILTER (payment_type = 'Credit card') AS card_trips,
    count(*) FILTER (tip_amount > 0) AS tipped_trips,
    avg(tip_amount) FILTER (payment_type = 'Credit card') AS avg_card_tip
FROM taxi_records
WHERE reason IS NULL
GROUP BY ALL
