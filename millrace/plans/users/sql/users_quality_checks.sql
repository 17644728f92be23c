-- uses: constraint_values.sql
-- The query's constraint_message is free text and is not stated here.
SELECT
    check_name,
    check_level,
    if(bool_and(holds) OVER (PARTITION BY check_name), 'Success', check_level) AS check_status,
    constraint_name,
    if(holds, 'Success', 'Failure') AS constraint_status,
    value
FROM (
    SELECT
        *,
        coalesce(
            CASE constraint_name WHEN 'max_age' THEN value <= 100 WHEN 'size' THEN value >= 20000 ELSE value = 1 END,
            false
        ) AS holds
    FROM constraint_values
)
