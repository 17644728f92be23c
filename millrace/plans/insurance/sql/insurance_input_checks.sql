WITH categories AS (
    SELECT dataset, column_name, value
    FROM insured_drivers UNPIVOT INCLUDE NULLS (value FOR column_name IN (sex, car_class))
),
numbers AS (
    SELECT dataset, column_name, value
    FROM insured_drivers UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (age, driving_experience, speeding_penalties, parking_penalties, total_car_accident)
    )
),
cells AS (
    SELECT
        dataset,
        column_name,
        value IS NULL AS missing,
        bool_or(dataset = 'train') OVER (PARTITION BY column_name, value) AS covered
    FROM categories
    UNION ALL
    SELECT
        dataset,
        column_name,
        value IS NULL,
        value BETWEEN min(value) FILTER (dataset = 'train') OVER (PARTITION BY column_name)
            AND max(value) FILTER (dataset = 'train') OVER (PARTITION BY column_name)
    FROM numbers
)
SELECT
    dataset,
    column_name,
    count(*) AS row_count,
    count(*) FILTER (missing) AS null_count,
    count(*) FILTER (NOT missing AND covered IS NOT TRUE) AS unseen_count,
    null_count + unseen_count = 0 AS passed
FROM cells
GROUP BY dataset, column_name
