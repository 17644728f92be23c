"""DDL schemas for the file-based data sources."""

FLIGHTS = (
    "flight_id bigint, scheduled_departure timestamp_ntz, day_of_week int, airline string, tail_number string, "
    "origin_airport string, destination_airport string, departure_delay int, air_time int, distance int, "
    "diverted int, cancelled int, cancellation_reason string, loaded_at timestamp_ntz"
)

TAXI_LINES = "line_id bigint, source_file string, line_no bigint, raw_line string"

LOCATION_PAGES = "page_id bigint, fetched_at timestamp_ntz, page_no bigint, status_code int, body string"

SHOP_USERS = (
    "id bigint, name string, surname string, second_name string, passport_num string, city string, sex string, "
    "age int, total_orders int, card_number string, loaded_at timestamp_ntz"
)

SESSION_STATS = (
    "session_id bigint, started_at timestamp_ntz, user_type string, platform string, duration int, "
    "item_info_events int, select_item_events int, make_order_events int, events_per_min double, is_bot int"
)


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema, such as those above."""
    return [field.split()[0] for field in schema.split(",")]
