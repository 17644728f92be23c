SELECT 'Dataset' AS entity, '*' AS instance, 'Size' AS name, CAST(count(*) AS DOUBLE) AS value FROM shop_users
UNION ALL
SELECT 'Column', instance, 'Completeness', value
FROM (
    SELECT avg(CAST(COLUMNS(['name', 'surname', 'second_name', 'passport_num', 'city']) IS NOT NULL AS INTEGER))
    FROM shop_users
) UNPIVOT INCLUDE NULLS (value FOR instance IN (COLUMNS(*)))
UNION ALL
SELECT 'Column', instance, 'Compliance', value
FROM (
    SELECT
        avg(if(age < 0, 1, 0)) AS "age less than 0",
        avg(if(age > 100, 1, 0)) AS "age great than 100",
        avg(if(total_orders < 0, 1, 0)) AS "orders less than 0"
    FROM shop_users
) UNPIVOT INCLUDE NULLS (value FOR instance IN (COLUMNS(*)))
