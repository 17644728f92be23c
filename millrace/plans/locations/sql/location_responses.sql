SELECT
    page_id,
    fetched_at,
    page_no,
    status_code,
    CAST(fetched_at AS DATE) AS crawl_date,
    CASE WHEN json_type(document, '$.results') = 'ARRAY' THEN json_extract(document, '$.results[*]') END AS results
FROM (SELECT *, CASE WHEN status_code = 200 AND json_valid(body) THEN body END AS document FROM location_pages)
