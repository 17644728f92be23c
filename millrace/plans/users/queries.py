"""Customer jobs that run on a data directory containing the ``shop_users`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.functions.masking import mask_card, mask_card_with_pandas
from millrace.plans.users import cleaning, monitoring, standards, suggested_rules
from millrace.quality.checks import run_checks
from millrace.quality.profiling import profile_columns, profile_duplicate_keys
from millrace.sources.parquet import read_table, get_table_path
from millrace.sources.workspace import run_folder

TABLE = "shop_users"


def card_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card number alongside its masked form."""
    return _read_card_numbers(spark, data_dir).withColumn(
        "hidden", mask_card(col("card_number"))
    )


def card_mask_pandas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask card numbers like :func:`card_mask`, using an Arrow-batched pandas UDF."""
    return _read_card_numbers(spark, data_dir).withColumn(
        "hidden", mask_card_with_pandas(col("card_number"))
    )


def users_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the export's row count, completeness and out-of-range value rates."""
    return monitoring.publish_metrics(
        spark, get_table_path(data_dir, TABLE), run_folder(spark, "user_metrics")
    )


def users_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four standard checks and publish the result of each constraint."""
    return monitoring.publish_checks(
        spark, get_table_path(data_dir, TABLE), run_folder(spark, "user_checks")
    )


def users_check_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metrics evaluated by the standard checks."""
    return run_checks(read_table(spark, data_dir, TABLE), standards.CHECKS).metrics()


def users_quality_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer data quality metrics per city."""
    return monitoring.compute_quality_by_city(read_table(spark, data_dir, TABLE))


def users_quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completeness per load date, with alerts for sharp drops."""
    return monitoring.update_history(
        spark, get_table_path(data_dir, TABLE), run_folder(spark, "user_history")
    )


def approx_users_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of ids, passport numbers and card numbers."""
    return monitoring.estimate_distinct_identifiers(read_table(spark, data_dir, TABLE))


def users_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the customer table."""
    return profile_columns(
        read_table(spark, data_dir, TABLE), quantities=["age", "total_orders"]
    )


def users_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids and whether their rows are exact duplicates or have conflicting values."""
    return profile_duplicate_keys(read_table(spark, data_dir, TABLE), "id", "loaded_at")


def users_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that fail validation, each with the rules it violates."""
    return cleaning.find_rule_violations(read_table(spark, data_dir, TABLE))


def users_clean_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customers that pass all rules, with card numbers masked."""
    output_dir = run_folder(spark, "clean_users")
    return cleaning.publish_clean_users(
        spark,
        get_table_path(data_dir, TABLE),
        f"{output_dir}/valid",
        f"{output_dir}/quarantine",
    )


def _read_card_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE).select("id", "card_number")


def users_rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest rules from the first week of loads and validate later loads against them."""
    return suggested_rules.derive_rules(
        spark, get_table_path(data_dir, TABLE), run_folder(spark, "suggested_rules")
    )
