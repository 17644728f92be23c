-- uses: ../../plans/taxi/sql/taxi_records.sql
SELECT month, payment_type, count(*) AS trips, avg(tip_amount) AS tips_average_amount
FROM taxi_records
WHERE reason IS NULL
GROUP BY month, payment_type
