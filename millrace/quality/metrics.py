"""Dataset metrics. All metrics share a single scan, except uniqueness, which needs a separate group-by per column."""

from collections import ChainMap
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from millrace.functions.logic import quoted
from millrace.operators.execution import in_parallel
from millrace.sources.local import local_frame


@dataclass(frozen=True)
class Metric:
    """The definition of a numeric dataset metric.

    ``aggregate`` is a SQL aggregate expression over the dataset's rows or, if ``counted_column`` is set, over the
    ``occurrences`` of that column's non-null values.
    """

    entity: str
    instance: str
    name: str
    aggregate: str
    counted_column: str | None = None

    @property
    def value(self) -> Column:
        return expr(self.aggregate).cast("double")

    def input_from(self, df: DataFrame) -> DataFrame:
        """Return the DataFrame to aggregate: ``df`` itself, or the value counts of ``counted_column``."""
        return (
            df
            if self.counted_column is None
            else count_value_occurrences(df, self.counted_column)
        )


MetricValues = dict[Metric, float | None]


def size() -> Metric:
    """Build a metric for the row count."""
    return Metric("Dataset", "*", "Size", "count(*)")


def completeness(column: str) -> Metric:
    """Build a metric for the fraction of rows in which the column is not null."""
    return Metric(
        "Column",
        column,
        "Completeness",
        f"try_divide(count({quoted(column)}), count(*))",
    )


def compliance(name: str, condition: str) -> Metric:
    """Build a metric for the fraction of rows that satisfy a SQL condition. A null result counts as false."""
    return Metric(
        "Column", name, "Compliance", f"try_divide(count_if({condition}), count(*))"
    )


def maximum(column: str) -> Metric:
    """Build a metric for the maximum of a numeric column."""
    return Metric(
        "Column", column, "Maximum", f"max(try_cast({quoted(column)} AS double))"
    )


def uniqueness(column: str) -> Metric:
    """Build a metric for the number of values that occur exactly once, divided by the non-null count."""
    return Metric(
        "Column",
        column,
        "Uniqueness",
        "try_divide(count_if(occurrences = 1), sum(occurrences))",
        column,
    )


def count_value_occurrences(df: DataFrame, column: str) -> DataFrame:
    """Count the ``occurrences`` of each non-null value in the column."""
    value = col(quoted(column))
    return (
        df.filter(value.isNotNull()).groupBy(value).agg(count("*").alias("occurrences"))
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return :func:`count_value_occurrences` filtered to values that occur more than once."""
    return count_value_occurrences(df, column).filter(col("occurrences") > 1)


def compute_metrics(df: DataFrame, metrics: Sequence[Metric]) -> MetricValues:
    """Compute each distinct metric once, running the shared scan and the uniqueness aggregations in parallel."""
    metric_groups: dict[str | None, list[Metric]] = {}
    for metric in dict.fromkeys(metrics):
        metric_groups.setdefault(metric.counted_column, []).append(metric)

    def compute_group(group: list[Metric]) -> MetricValues:
        return dict(
            zip(
                group,
                group[0]
                .input_from(df)
                .agg(*(metric.value for metric in group))
                .first(),
            )
        )

    metric_values = ChainMap(
        *in_parallel(df.sparkSession, compute_group, metric_groups.values())
    )
    return {metric: metric_values[metric] for metric in metrics}


def metrics_to_dataframe(spark: SparkSession, metric_values: MetricValues) -> DataFrame:
    """Return one row per metric: ``entity, instance, name, value``."""
    rows = [
        {**asdict(metric), "value": value} for metric, value in metric_values.items()
    ]
    return local_frame(
        spark, rows, "entity string, instance string, name string, value double"
    )
