-- uses: location_entries.sql
SELECT *, row_number() OVER (PARTITION BY crawl_date ORDER BY resident_cnt DESC, sequence) AS daily_rank
FROM (
    SELECT * FROM location_entries
    QUALIFY sequence = max(sequence) OVER (PARTITION BY crawl_date, location_id)
)
