-- uses: category_index.sql
SELECT
    session_id,
    CASE WHEN len(list_filter(numbers, lambda number: isfinite(number))) = 7 THEN numbers END AS features,
    is_bot
FROM (
    SELECT
        session_id,
        CAST([
            u.label_index, duration, p.label_index, item_info_events, select_item_events, make_order_events,
            events_per_min
        ] AS DOUBLE[]) AS numbers,
        is_bot
    FROM session_stats
    LEFT JOIN category_index u ON u.column_name = 'user_type' AND u.label = user_type
    LEFT JOIN category_index p ON p.column_name = 'platform' AND p.label = platform
)
