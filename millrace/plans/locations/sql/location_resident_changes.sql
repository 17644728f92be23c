-- uses: daily_entries.sql
SELECT
    location_id,
    crawl_date,
    previous_date,
    CAST(len(newer) - len(list_intersect(newer, older)) AS INTEGER) AS arrived,
    CAST(len(older) - len(list_intersect(newer, older)) AS INTEGER) AS departed,
    CAST(len(newer) AS INTEGER) AS resident_count
FROM (
    SELECT
        location_id,
        crawl_date,
        lag(crawl_date) OVER history AS previous_date,
        list_distinct(residents) AS newer,
        lag(list_distinct(residents)) OVER history AS older
    FROM daily_entries
    WINDOW history AS (PARTITION BY location_id ORDER BY crawl_date)
)
WHERE previous_date IS NOT NULL AND arrived + departed > 0
