SELECT
    id,
    loaded_at,
    list_filter(
        [
            if(age > 100, 'max_age', NULL),
            if(age < 0, 'non_negative_age', NULL),
            if(age IS NULL, 'complete_age', NULL),
            if(name IS NULL, 'complete_name', NULL),
            if(surname IS NULL, 'complete_surname', NULL),
            if(second_name IS NULL, 'complete_second_name', NULL),
            if(sex NOT IN ('male', 'female'), 'allowed_sex', NULL),
            if(total_orders < 0, 'non_negative_orders', NULL),
            if(id_rows > 1, 'unique_id', NULL)
        ],
        lambda broken: broken IS NOT NULL
    ) AS violations
FROM (SELECT *, count(id) OVER (PARTITION BY id) AS id_rows FROM shop_users)
WHERE len(violations) > 0
