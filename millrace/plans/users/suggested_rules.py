"""Data quality rules inferred from the first week of customer loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from millrace.functions.dates import in_periods
from millrace.quality.suggestions import suggest_rules, verify_rules
from millrace.sources.files import overwrites
from millrace.sources.parquet import read_parquet, write_parquet

LOAD_TIME_COLUMN = "loaded_at"


@overwrites("rules_path")
def derive_rules(
    spark: SparkSession, data_path: str, rules_path: str, baseline_days: int = 7
) -> DataFrame:
    """Infer and save rules from the earliest load dates, then validate all later loads against them."""
    users_df = read_parquet(spark, data_path, [LOAD_TIME_COLUMN])
    date_rows = (
        users_df.select(to_date(LOAD_TIME_COLUMN).alias("day"))
        .distinct()
        .orderBy("day")
        .take(baseline_days)
    )
    is_baseline = (
        in_periods(col(LOAD_TIME_COLUMN), [row.day for row in date_rows], "day")
        if date_rows
        else lit(False)
    )
    rules_df = write_parquet(
        suggest_rules(users_df.filter(is_baseline), LOAD_TIME_COLUMN),
        rules_path,
        single_file=True,
    )
    return verify_rules(users_df.filter(~is_baseline), rules_df, LOAD_TIME_COLUMN)


def verify_loads(spark: SparkSession, data_path: str, rules_path: str) -> DataFrame:
    """Validate new loads against saved rules. The baseline data is not required."""
    return verify_rules(
        read_parquet(spark, data_path, [LOAD_TIME_COLUMN]),
        read_parquet(spark, rules_path),
        LOAD_TIME_COLUMN,
    )
