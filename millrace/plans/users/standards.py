"""Data quality thresholds, checks and row-level rules for the customer export."""

from millrace.functions.logic import sql_text
from millrace.quality.checks import (
    Check,
    Level,
    has_max,
    has_size,
    is_complete,
    is_contained_in,
    is_non_negative,
    is_unique,
)
from millrace.quality.rules import RowRule, UniqueRule

MAX_AGE = 100
MIN_ROWS = 20_000
ALLOWED_SEXES = ("male", "female")
NAME_COLUMNS = ("name", "surname", "second_name")
MONITORED_COLUMNS = (*NAME_COLUMNS, "passport_num", "city")

NEGATIVE_AGE = "age < 0"
EXCESSIVE_AGE = f"age > {MAX_AGE}"
NEGATIVE_ORDERS = "total_orders < 0"

# Out-of-range conditions. Downstream consumers of the metrics report depend on these exact names.
MONITORED_CONDITIONS = {
    "age less than 0": NEGATIVE_AGE,
    "age great than 100": EXCESSIVE_AGE,
    "orders less than 0": NEGATIVE_ORDERS,
}

CHECKS = (
    Check(
        "Users Age Check",
        Level.WARNING,
        [
            has_max("age", f"value <= {MAX_AGE}"),
            is_non_negative("age"),
            is_complete("age"),
        ],
    ),
    Check(
        "Users FIO Check",
        Level.WARNING,
        [is_complete(column) for column in NAME_COLUMNS],
    ),
    Check("Users Sex Check", Level.WARNING, [is_contained_in("sex", ALLOWED_SEXES)]),
    Check(
        "Users Dataset Check",
        Level.ERROR,
        [has_size(f"value >= {MIN_ROWS}"), is_unique("id")],
    ),
)

ROW_RULES = (
    RowRule("max_age", EXCESSIVE_AGE),
    RowRule("non_negative_age", NEGATIVE_AGE),
    *(
        RowRule(f"complete_{column}", f"{column} IS NULL")
        for column in ("age", *NAME_COLUMNS)
    ),
    RowRule("allowed_sex", f"sex NOT IN ({', '.join(map(sql_text, ALLOWED_SEXES))})"),
    RowRule("non_negative_orders", NEGATIVE_ORDERS),
    UniqueRule("unique_id", "id"),
)

# Consumers look up customers by id, so published rows also require a non-null id.
PUBLISHING_RULES = (RowRule("complete_id", "id IS NULL"), *ROW_RULES)
