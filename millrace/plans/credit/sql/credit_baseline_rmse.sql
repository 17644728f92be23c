SELECT
    dataset,
    count(*) AS row_count,
    sqrt(avg((credit_amount - coalesce(segment_mean, overall_mean)) ** 2)) AS rmse,
    sqrt(avg((credit_amount - overall_mean) ** 2)) AS rmse_overall_mean
FROM (
    SELECT
        *,
        avg(credit_amount) FILTER (dataset = 'train') OVER (PARTITION BY sex, married) AS segment_mean,
        avg(credit_amount) FILTER (dataset = 'train') OVER () AS overall_mean
    FROM credit_records
    WHERE isfinite(credit_amount)
)
GROUP BY dataset
