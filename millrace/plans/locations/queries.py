"""Location job entry points. Each reads the ``location_pages`` table from ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.locations import catalog, reports, top_table
from millrace.sources.parquet import read_table, get_table_path
from millrace.sources.workspace import run_folder

TABLE = "location_pages"


def locations_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the pages into one typed row per location entry."""
    run_dir = run_folder(spark, "location_entries")
    return reports.publish_entries(
        spark,
        get_table_path(data_dir, TABLE),
        f"{run_dir}/entries",
        f"{run_dir}/unreadable",
    )


def locations_daily_top_three(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most populated locations for each crawl date."""
    top_df = reports.get_daily_top_locations(read_table(spark, data_dir, TABLE))
    return top_df.select("crawl_date", "rank", "location_id", "name", "resident_cnt")


def locations_top_three_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new table by upserting the top three locations for each crawl date."""
    return top_table.backfill_top_three(
        spark, get_table_path(data_dir, TABLE), run_folder(spark, "top_locations")
    )


def locations_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new catalog by upserting the full crawl for each crawl date."""
    run_dir = run_folder(spark, "location_catalog")
    return catalog.load_catalog(
        spark,
        get_table_path(data_dir, TABLE),
        f"{run_dir}/catalog",
        f"{run_dir}/rejects",
    )


def location_crawl_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each daily crawl is complete and loadable."""
    return reports.audit_crawls(read_table(spark, data_dir, TABLE))


def location_resident_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the residents that each location gained and lost between crawls."""
    return reports.detect_resident_changes(read_table(spark, data_dir, TABLE))


def dimension_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current locations and residents in each dimension."""
    return reports.compute_population_by_dimension(read_table(spark, data_dir, TABLE))
