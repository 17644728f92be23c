SELECT
    load_date,
    column_name,
    row_count,
    filled / row_count AS completeness,
    earlier_filled / earlier_rows AS previous_completeness,
    coalesce(10 * earlier_filled * row_count > (10 * filled + row_count) * earlier_rows, false) AS alert
FROM (
    SELECT
        CAST(loaded_at AS DATE) AS load_date,
        column_name,
        count(*) AS row_count,
        count(value) AS filled,
        lag(count(*)) OVER loads AS earlier_rows,
        lag(count(value)) OVER loads AS earlier_filled
    FROM shop_users UNPIVOT INCLUDE NULLS (value FOR column_name IN (name, surname, second_name, passport_num, city))
    GROUP BY load_date, column_name
    WINDOW loads AS (PARTITION BY column_name ORDER BY load_date)
)
