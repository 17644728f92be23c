WITH cells AS (
    SELECT *, count(*) OVER (PARTITION BY column_name, value) AS occurrences
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM shop_users)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT
    column_name,
    count(occurrences) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    count(value) FILTER (occurrences = 1) / nullif(count(value), 0) AS uniqueness,
    min(number) AS min_value,
    max(number) AS max_value,
    avg(number) AS mean_value,
    min(characters) AS min_length,
    max(characters) AS max_length
FROM (
    SELECT
        *,
        CASE WHEN column_name IN ('age', 'total_orders') THEN TRY_CAST(value AS BIGINT) END AS number,
        CASE WHEN column_type = 'VARCHAR' THEN CAST(length(value) AS INTEGER) END AS characters
    FROM (DESCRIBE shop_users)
    LEFT JOIN cells USING (column_name)
)
GROUP BY column_name
