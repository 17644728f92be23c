-- uses: location_responses.sql
SELECT
    page_id,
    fetched_at,
    CAST(place - 1 AS INTEGER) AS position,
    crawl_date,
    TRY_CAST(element ->> 'id' AS BIGINT) AS location_id,
    element ->> 'name' AS name,
    element ->> 'type' AS type,
    element ->> 'dimension' AS dimension,
    json_extract_string(element, '$.residents[*]') AS residents,
    CAST(json_array_length(element, '$.residents') AS INTEGER) AS resident_cnt,
    greatest(0, length(name), length(type), length(dimension)) <= 100 AS fits,
    row_number() OVER (ORDER BY fetched_at, page_id, place) AS sequence
FROM (SELECT * EXCLUDE (results), unnest(results) AS element, generate_subscripts(results, 1) AS place FROM location_responses)
WHERE json_type(element, '$.id') IN ('BIGINT', 'UBIGINT')
    AND location_id IS NOT NULL
    AND json_type(element, '$.residents') = 'ARRAY'
