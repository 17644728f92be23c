-- uses: distinct_runs.sql
SELECT model_name, latest_version, model_version AS production_version, run_id, f1
FROM (
    SELECT model_name, max(model_version) AS latest_version
    FROM distinct_runs
    WHERE model_name IS NOT NULL AND model_version IS NOT NULL
    GROUP BY model_name
)
LEFT JOIN (
    SELECT * FROM distinct_runs
    WHERE model_stage = 'Production' AND model_version IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY model_version DESC, run_id) = 1
) USING (model_name)
