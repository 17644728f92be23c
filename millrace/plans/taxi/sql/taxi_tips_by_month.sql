-- uses: taxi_records.sql
SELECT month, payment_type, avg(tip_amount) AS tips_average_amount
FROM taxi_records
WHERE reason IS NULL
GROUP BY month, payment_type
