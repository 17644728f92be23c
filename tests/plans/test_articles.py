from datetime import date

import pytest

from millrace.errors import JobError
from millrace.plans.articles.schedule import backfill_articles


def test_backfill_skips_sundays_and_warns_on_missing_articles(spark, odd_dir, caplog):
    calendar_df = backfill_articles(
        spark, f"{odd_dir}/documents.parquet", date(2024, 2, 28), date(2024, 3, 4)
    )
    assert sorted(calendar_df.collect()) == [
        (date(2024, 2, 28), 3, None, "null_heading"),
        (date(2024, 2, 29), 4, "", "found"),
        (date(2024, 3, 1), 5, "", "found"),
        (date(2024, 3, 2), 6, None, "missing"),
        (date(2024, 3, 4), 1, " Monday \r", "found"),
    ]
    assert "No article for weekday 6" in caplog.text


def test_backfill_rejects_reversed_date_range(spark, odd_dir):
    with pytest.raises(JobError, match="before the first"):
        backfill_articles(
            spark, f"{odd_dir}/documents.parquet", date(2024, 3, 2), date(2024, 3, 1)
        )
