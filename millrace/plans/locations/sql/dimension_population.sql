-- uses: location_entries.sql
SELECT
    dimension,
    count(*) AS locations,
    count(*) FILTER (resident_cnt = 0) AS empty_locations,
    CAST(sum(resident_cnt) AS BIGINT) AS resident_total,
    len(list_distinct(flatten(list(residents)))) AS distinct_residents,
    first(location_id ORDER BY resident_cnt DESC, location_id) AS largest_location_id
FROM (SELECT * FROM location_entries QUALIFY sequence = max(sequence) OVER (PARTITION BY location_id))
GROUP BY dimension
