-- uses: distinct_runs.sql
SELECT run_id, name, 'param' AS kind, value AS text_value, CAST(NULL AS DOUBLE) AS metric_value
FROM distinct_runs UNPIVOT (value FOR name IN (COLUMNS('^(impurity|max_depth|max_num_trees|stage_.*)$')))
UNION ALL
SELECT run_id, name, 'metric', NULL, value
FROM distinct_runs UNPIVOT (value FOR name IN (accuracy, f1, weighted_precision, weighted_recall))
