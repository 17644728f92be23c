-- uses: taxi_records.sql
SELECT line_id, source_file, line_no, raw_line, reason
FROM taxi_records
WHERE reason IS NOT NULL
