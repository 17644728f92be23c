SELECT
    source_table,
    column_name,
    label,
    count(*) AS row_count,
    CAST(
        row_number() OVER (PARTITION BY source_table, column_name ORDER BY count(*) DESC, label) - 1 AS INTEGER
    ) AS label_index
FROM (
    SELECT 'session_stats' AS source_table, 'user_type' AS column_name, user_type AS label FROM session_stats
    UNION ALL SELECT 'session_stats', 'platform', platform FROM session_stats
    UNION ALL SELECT 'insured_drivers', 'sex', sex FROM insured_drivers
    UNION ALL SELECT 'insured_drivers', 'car_class', car_class FROM insured_drivers
    UNION ALL SELECT 'credit_records', 'sex', sex FROM credit_records
    UNION ALL SELECT 'passengers', 'sex', sex FROM passengers
    UNION ALL SELECT 'passengers', 'embarked', embarked FROM passengers
    UNION ALL SELECT 'flowers', 'species', species FROM flowers
)
WHERE label IS NOT NULL
GROUP BY source_table, column_name, label
