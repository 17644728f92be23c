SELECT
    CAST(run_date AS DATE) AS run_date,
    CAST(isodow(run_date) AS INTEGER) AS weekday,
    string_split(text, chr(10))[1] AS heading,
    CASE WHEN doc_id IS NULL THEN 'missing' WHEN text IS NULL THEN 'null_heading' ELSE 'found' END AS status
FROM generate_series(DATE '2022-03-01', DATE '2022-03-14', INTERVAL 1 DAY) AS schedule (run_date)
LEFT JOIN documents ON doc_id = isodow(run_date)
WHERE isodow(run_date) <> 7
