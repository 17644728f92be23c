SELECT
    id,
    name,
    surname,
    second_name,
    city,
    sex,
    age,
    total_orders,
    left(card_number, 4) || 'XXXXXXXX' || substring(card_number, 13) AS hidden
FROM (SELECT *, count(id) OVER (PARTITION BY id) AS id_rows FROM (SELECT DISTINCT * FROM shop_users))
WHERE id_rows = 1
    AND name IS NOT NULL AND surname IS NOT NULL AND second_name IS NOT NULL
    AND age BETWEEN 0 AND 100
    AND coalesce(total_orders, 0) >= 0
    AND coalesce(sex, 'male') IN ('male', 'female')
