SELECT *
FROM (
    SELECT
        CAST(max(age) AS DOUBLE) AS max_age,
        avg(if(age < 0, 0, 1)) AS non_negative_age,
        avg(if(age IS NULL, 0, 1)) AS complete_age,
        avg(if(name IS NULL, 0, 1)) AS complete_name,
        avg(if(surname IS NULL, 0, 1)) AS complete_surname,
        avg(if(second_name IS NULL, 0, 1)) AS complete_second_name,
        avg(if(sex NOT IN ('male', 'female'), 0, 1)) AS allowed_sex,
        CAST(count(*) AS DOUBLE) AS size,
        avg(if(id_rows = 1, 1, 0)) FILTER (id IS NOT NULL) AS unique_id
    FROM (SELECT *, count(*) OVER (PARTITION BY id) AS id_rows FROM shop_users)
) UNPIVOT INCLUDE NULLS (value FOR constraint_name IN (COLUMNS(*)))
JOIN (
    VALUES
        ('max_age', 'Users Age Check', 'Warning', 'age', 'Maximum'),
        ('non_negative_age', 'Users Age Check', 'Warning', 'non_negative_age', 'Compliance'),
        ('complete_age', 'Users Age Check', 'Warning', 'age', 'Completeness'),
        ('complete_name', 'Users FIO Check', 'Warning', 'name', 'Completeness'),
        ('complete_surname', 'Users FIO Check', 'Warning', 'surname', 'Completeness'),
        ('complete_second_name', 'Users FIO Check', 'Warning', 'second_name', 'Completeness'),
        ('allowed_sex', 'Users Sex Check', 'Warning', 'allowed_sex', 'Compliance'),
        ('size', 'Users Dataset Check', 'Error', '*', 'Size'),
        ('unique_id', 'Users Dataset Check', 'Error', 'id', 'Uniqueness')
) AS constraints (constraint_name, check_name, check_level, instance, metric) USING (constraint_name)
