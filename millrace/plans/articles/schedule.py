"""Backfill the article schedule for a date range using a single join instead of one lookup per day."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, lit, substring_index, when

from millrace.errors import JobError
from millrace.functions.dates import iso_weekday
from millrace.sources.parquet import read_parquet
from millrace.sources.workspace import checkpoint

log = logging.getLogger(__name__)

MONDAY, SATURDAY = 1, 6


def articles_from_documents(documents: DataFrame) -> DataFrame:
    """Extract ``id, heading`` from documents, using the first line as the heading."""
    return documents.select(
        col("doc_id").alias("id"), substring_index("text", "\n", 1).alias("heading")
    )


def article_calendar(
    articles: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Return one row per date, excluding Sundays, with its heading and status (found, null_heading or missing)."""
    if last_date < first_date:
        raise JobError(
            f"The last run date {last_date} is before the first, {first_date}"
        )
    day_offsets = articles.sparkSession.range(
        (last_date - first_date).days + 1, numPartitions=1
    )
    run_date = date_add(lit(first_date), col("id").cast("int"))
    run_dates = day_offsets.select(
        run_date.alias("run_date"), iso_weekday(run_date).alias("weekday")
    )
    weekday_articles = articles.filter(col("id").between(MONDAY, SATURDAY))
    # Deduplicate by id, keeping the minimum heading, so the join yields one row per date.
    deduplicated_df = weekday_articles.groupBy("id").agg(
        F.min("heading").alias("heading")
    )
    status = (
        when(col("id").isNull(), "missing")
        .when(col("heading").isNull(), "null_heading")
        .otherwise("found")
    )
    return (
        run_dates.filter(col("weekday") <= SATURDAY)
        .join(deduplicated_df, col("weekday") == col("id"), "left")
        .select("run_date", "weekday", "heading", status.alias("status"))
    )


def backfill_articles(
    spark: SparkSession, documents_path: str, first_date: date, last_date: date
) -> DataFrame:
    """Look up the heading for each run date in the inclusive range, and warn about dates without an article."""
    articles = articles_from_documents(
        read_parquet(spark, documents_path, ["doc_id", "text"])
    )
    calendar = checkpoint(article_calendar(articles, first_date, last_date))
    missing_by_weekday = calendar.filter(col("status") == "missing").groupBy("weekday")
    for row in missing_by_weekday.agg(
        count("*"), F.min("run_date"), F.max("run_date")
    ).collect():
        log.warning("No article for weekday %s, on %s run dates from %s to %s", *row)
    return calendar
