-- uses: location_responses.sql
-- uses: location_entries.sql
SELECT
    crawl_date,
    responses,
    failed,
    broken,
    "empty",
    good,
    missing_pages,
    coalesce(found, 0) AS entries,
    CAST(coalesce(elements, 0) - entries AS BIGINT) AS skipped_elements,
    coalesce(ids, 0) AS locations,
    entries > 0 AS loadable
FROM (
    SELECT
        crawl_date,
        count(*) AS responses,
        count(*) FILTER (status_code <> 200) AS failed,
        count(*) FILTER (status_code = 200 AND results IS NULL) AS broken,
        count(*) FILTER (len(results) = 0) AS "empty",
        count(*) FILTER (len(results) > 0) AS good,
        count(DISTINCT page_no) - count(DISTINCT page_no) FILTER (len(results) > 0) AS missing_pages,
        sum(len(results)) AS elements
    FROM location_responses
    GROUP BY crawl_date
)
LEFT JOIN (
    SELECT crawl_date, count(*) AS found, count(DISTINCT location_id) AS ids FROM location_entries GROUP BY crawl_date
) USING (crawl_date)
