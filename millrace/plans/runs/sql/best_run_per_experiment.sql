-- uses: distinct_runs.sql
SELECT experiment, run_id, start_time, f1, accuracy, count(*) OVER (PARTITION BY experiment) AS candidates
FROM distinct_runs
WHERE scored
QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY f1 DESC, start_time NULLS LAST, run_id) = 1
