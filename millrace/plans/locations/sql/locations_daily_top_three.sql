-- uses: daily_entries.sql
SELECT crawl_date, CAST(daily_rank AS INTEGER) AS "rank", location_id, name, resident_cnt
FROM daily_entries
WHERE daily_rank <= 3
