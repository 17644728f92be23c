SELECT
    city,
    count(*) AS row_count,
    count(name) / count(*) AS name_completeness,
    count(surname) / count(*) AS surname_completeness,
    count(second_name) / count(*) AS second_name_completeness,
    count(passport_num) / count(*) AS passport_num_completeness,
    count(*) FILTER (age < 0) / count(*) AS negative_age_share,
    count(*) FILTER (age > 100) / count(*) AS over_100_share,
    count(*) FILTER (total_orders < 0) / count(*) AS negative_orders_share
FROM shop_users
GROUP BY city
