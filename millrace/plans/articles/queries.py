"""Article schedule queries over a data directory containing the ``documents`` table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.articles.schedule import backfill_articles
from millrace.sources.parquet import get_table_path


def article_calendar_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heading for each run date in the first two weeks of March 2022."""
    return backfill_articles(
        spark,
        get_table_path(data_dir, "documents"),
        date(2022, 3, 1),
        date(2022, 3, 14),
    )
