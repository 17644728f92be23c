-- uses: distinct_runs.sql
SELECT
    run_id,
    experiment,
    start_time,
    status,
    TRY_CAST(regexp_extract(duration, '^([0-9]+(\.[0-9]+)?)(ms|s|min|h)$', 1) AS DOUBLE)
        * CASE regexp_extract(duration, '[a-z]+$') WHEN 'ms' THEN 0.001 WHEN 's' THEN 1 WHEN 'min' THEN 60 ELSE 3600 END
        AS duration_seconds,
    TRY_CAST(regexp_extract(max_depth, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS max_depth,
    TRY_CAST(regexp_extract(max_num_trees, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS max_bins,
    CASE WHEN isfinite(gain) THEN gain END AS min_info_gain,
    TRY_CAST(regexp_extract(stage_3_type, 'numTrees=([0-9]*)', 1) AS INTEGER) AS num_trees,
    accuracy,
    f1
FROM (
    SELECT
        *,
        TRY_CAST(regexp_extract(impurity, '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1) AS DOUBLE) AS gain
    FROM distinct_runs
)
