SELECT
    id,
    count(*) AS row_count,
    count(DISTINCT shop_users) AS distinct_rows,
    list_filter(
        [
            if(count(DISTINCT [age]) > 1, 'age', NULL),
            if(count(DISTINCT [card_number]) > 1, 'card_number', NULL),
            if(count(DISTINCT [city]) > 1, 'city', NULL),
            if(count(DISTINCT [name]) > 1, 'name', NULL),
            if(count(DISTINCT [passport_num]) > 1, 'passport_num', NULL),
            if(count(DISTINCT [second_name]) > 1, 'second_name', NULL),
            if(count(DISTINCT [sex]) > 1, 'sex', NULL),
            if(count(DISTINCT [surname]) > 1, 'surname', NULL),
            if(count(DISTINCT [total_orders]) > 1, 'total_orders', NULL)
        ],
        lambda conflict: conflict IS NOT NULL
    ) AS conflicting_columns,
    min(loaded_at) AS first_loaded_at,
    max(loaded_at) AS last_loaded_at
FROM shop_users
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) > 1
