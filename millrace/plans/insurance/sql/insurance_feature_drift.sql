WITH cells AS (
    SELECT dataset, column_name, value
    FROM (SELECT CAST(COLUMNS(* EXCLUDE (driver_id, has_car_accident)) AS VARCHAR) FROM insured_drivers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (dataset))))
),
shares AS (
    SELECT *, count(*) AS rows, count(*) / sum(count(*)) OVER (PARTITION BY dataset, column_name) AS share
    FROM cells
    GROUP BY dataset, column_name, value
),
training AS (SELECT * FROM shares WHERE dataset = 'train')
SELECT
    other.dataset,
    other.column_name,
    CAST(sum(other.rows) AS BIGINT) AS row_count,
    CASE WHEN EXISTS (FROM training) THEN sum(greatest(other.share - coalesce(training.share, 0), 0)) END AS drift
FROM shares AS other
LEFT JOIN training ON other.column_name = training.column_name AND other.value IS NOT DISTINCT FROM training.value
WHERE other.dataset <> 'train'
GROUP BY other.dataset, other.column_name
