SELECT
    CAST(loaded_at AS DATE) AS load_date,
    count(*) AS row_count,
    count(*) FILTER (age IS NULL OR age < 0 OR age > 100) AS bad_age,
    count(*) FILTER (name IS NULL OR surname IS NULL OR second_name IS NULL) AS incomplete_names,
    count(*) FILTER (sex NOT IN ('male', 'female')) AS bad_sex,
    count(id) FILTER (occurrence > 1) AS repeated_ids,
    CASE
        WHEN repeated_ids > 0 THEN 'Error'
        WHEN bad_age + incomplete_names + bad_sex > 0 THEN 'Warning'
        ELSE 'Success'
    END AS status
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at) AS occurrence FROM shop_users)
GROUP BY load_date
