SELECT
    credit_id,
    dataset,
    sex_index,
    is_married,
    CASE WHEN len(list_filter(numbers, lambda number: isfinite(number))) = 9 THEN numbers END AS features,
    is_credit_closed
FROM (
    SELECT
        *,
        CAST(married AS INTEGER) AS is_married,
        CAST([
            age, sex_index, is_married, salary, successfully_credit_completed, credit_completed_amount,
            active_credits, active_credits_amount, credit_amount
        ] AS DOUBLE[]) AS numbers
    FROM credit_records
    LEFT JOIN (
        SELECT sex, CAST(row_number() OVER (ORDER BY count(*) DESC, sex) - 1 AS INTEGER) AS sex_index
        FROM credit_records
        WHERE dataset = 'train' AND sex IS NOT NULL
        GROUP BY sex
    ) USING (sex)
)
