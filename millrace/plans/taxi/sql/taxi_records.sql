WITH split AS (
    SELECT
        *,
        list_transform(
            regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
            lambda field: regexp_replace(field, '^"((?:[^"]|"")*)"?', '\1')
        ) AS fields
    FROM taxi_lines
    WHERE line_no > 1
),
typed AS (
    SELECT
        *,
        list_transform(fields, lambda field: CASE
            WHEN regexp_full_match(field, ' *[+-]?[0-9]+ *') THEN TRY_CAST(field AS INTEGER)
        END) AS integers,
        list_transform(fields, lambda field: CASE
            WHEN regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(TRY_CAST(field AS DOUBLE))
            THEN TRY_CAST(field AS DOUBLE)
        END) AS numbers,
        CASE
            WHEN regexp_full_match(fields[2], '[0-9]{4}(-[0-9]{1,2}){2} [0-9]{1,2}(:[0-9]{1,2}){2}')
                AND fields[2] NOT LIKE '0000%'
            THEN try_strptime(fields[2], '%Y-%m-%d %H:%M:%S')
        END AS pickup_at
    FROM split
)
SELECT
    line_id,
    source_file,
    line_no,
    raw_line,
    pickup_at,
    strftime(pickup_at, '%Y-%m') AS month,
    CASE integers[10]
        WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
        WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip'
    END AS payment_type,
    integers[8] AS pickup_zone,
    numbers[5] AS trip_distance,
    numbers[11] AS fare_amount,
    numbers[14] AS tip_amount,
    CASE
        WHEN len(fields) < 14 THEN 'too_few_fields'
        WHEN NOT regexp_full_match(fields[10], ' *[+-]?[0-9]+ *') THEN 'bad_payment_type'
        WHEN tip_amount IS NULL THEN 'bad_tip'
        WHEN pickup_at IS NULL THEN 'bad_pickup_time'
        WHEN year(pickup_at) <> 2020 THEN 'other_year'
        WHEN payment_type IS NULL THEN 'unknown_payment_type'
    END AS reason
FROM typed
