-- uses: distinct_runs.sql
SELECT
    run_id,
    model_name,
    model_version,
    model_stage AS old_stage,
    CASE
        WHEN run_id = winner THEN 'Production'
        WHEN run_id <> winner AND model_stage = 'Production' THEN 'Archived'
        ELSE model_stage
    END AS new_stage
FROM distinct_runs
LEFT JOIN (
    SELECT model_name, first(run_id ORDER BY f1 DESC, model_version, run_id) AS winner
    FROM distinct_runs
    WHERE scored AND model_version IS NOT NULL
    GROUP BY model_name
) USING (model_name)
WHERE model_name IS NOT NULL AND model_version IS NOT NULL
