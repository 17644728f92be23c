-- uses: daily_entries.sql
SELECT CAST(location_id AS VARCHAR) AS id, name, type, dimension, resident_cnt
FROM daily_entries
WHERE daily_rank <= 3 AND fits
QUALIFY crawl_date = max(crawl_date) OVER (PARTITION BY location_id)
