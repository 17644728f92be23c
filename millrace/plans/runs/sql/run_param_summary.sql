-- uses: distinct_runs.sql
SELECT
    stage_3_label AS label,
    max_depth,
    max_num_trees AS max_bins,
    count(*) AS runs,
    count(*) FILTER (scored) AS scored_runs,
    count(DISTINCT experiment) AS experiments,
    avg(f1) FILTER (scored) AS avg_f1,
    min(f1) FILTER (scored) AS min_f1,
    max(f1) FILTER (scored) AS max_f1
FROM distinct_runs
WHERE stage_3_label IS NOT NULL
GROUP BY ALL
