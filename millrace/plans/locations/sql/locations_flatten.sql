-- uses: location_entries.sql
SELECT page_id, position, crawl_date, location_id, name, type, dimension, resident_cnt
FROM location_entries
