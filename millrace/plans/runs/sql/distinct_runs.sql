SELECT DISTINCT *, status = 'FINISHED' AND coalesce(isfinite(f1), false) AS scored FROM model_runs
