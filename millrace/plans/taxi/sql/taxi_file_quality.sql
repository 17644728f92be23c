-- uses: taxi_records.sql
SELECT
    source_file,
    count(line_id) AS data_lines,
    count(line_id) FILTER (reason IS NULL) AS accepted_lines,
    count(reason) AS rejected_lines,
    count(line_id) - count(DISTINCT raw_line) AS repeated_lines,
    count(line_id) FILTER (reason IS NULL AND NOT contains(source_file, month)) AS off_month_lines,
    accepted_lines / nullif(data_lines, 0) AS accepted_share
FROM (SELECT DISTINCT source_file FROM taxi_lines)
LEFT JOIN taxi_records USING (source_file)
GROUP BY source_file
