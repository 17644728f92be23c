"""Validate customer rows against data quality rules and publish the valid ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from millrace.functions.masking import mask_card
from millrace.plans.users import standards
from millrace.quality.rules import Rule, with_violations
from millrace.sources import schemas
from millrace.sources.files import overwrites
from millrace.sources.parquet import read_parquet, write_parquet
from millrace.sources.workspace import checkpoint

PUBLISHED_COLUMNS = [
    "id",
    *standards.NAME_COLUMNS,
    "city",
    "sex",
    "age",
    "total_orders",
    "hidden",
]


def find_rule_violations(
    users: DataFrame, rules: Sequence[Rule] = standards.ROW_RULES
) -> DataFrame:
    """Return the rows that violate any rule, including duplicates, with the names of the violated rules."""
    return (
        with_violations(users, rules)
        .filter(array_size("violations") > 0)
        .select("id", "loaded_at", "violations")
    )


@overwrites("result_path", "quarantine_path")
def publish_clean_users(
    spark: SparkSession, data_path: str, result_path: str, quarantine_path: str
) -> DataFrame:
    """Drop exact duplicates, publish valid customers and quarantine the rest, masking card numbers in both outputs."""
    users = read_parquet(spark, data_path, schemas.column_names(schemas.SHOP_USERS))
    masked = (
        users.distinct()
        .withColumn("hidden", mask_card(col("card_number")))
        .drop("card_number")
    )
    validated = with_violations(checkpoint(masked), standards.PUBLISHING_RULES)
    is_valid = array_size("violations") == 0
    write_parquet(validated.filter(~is_valid), quarantine_path)
    return write_parquet(
        validated.filter(is_valid).select(*PUBLISHED_COLUMNS), result_path
    )
