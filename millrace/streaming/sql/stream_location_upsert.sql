-- uses: ../../plans/locations/sql/location_entries.sql
SELECT CAST(location_id AS VARCHAR) AS id, name, type, dimension, resident_cnt, fetched_at
FROM location_entries
WHERE fits
QUALIFY sequence = max(sequence) OVER (PARTITION BY location_id)
