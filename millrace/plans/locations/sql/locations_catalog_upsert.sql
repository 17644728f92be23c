-- uses: location_entries.sql
SELECT
    CAST(location_id AS VARCHAR) AS id,
    name,
    type,
    dimension,
    resident_cnt,
    min(crawl_date) OVER (PARTITION BY location_id) AS first_seen,
    crawl_date AS last_seen
FROM location_entries
WHERE fits
QUALIFY sequence = max(sequence) OVER (PARTITION BY location_id)
