"""Categorical encoding: index non-null values from 0 by descending frequency, breaking ties in code point order."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, broadcast, col, count, desc

from millrace.operators.ranking import number_within_groups
from millrace.operators.skew import MAX_BROADCAST_BYTES, join_summary
from millrace.sources.local import local_frame

MAX_LABELS_IN_MEMORY = 200_000

# Maps column name -> label -> row count, with labels ordered by category code.
Vocabulary = dict[str, dict[str, int]]


def label_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's non-null labels in a single scan, returning ``column_name, label, row_count``."""
    strings_df = df.select(*(col(name).cast("string") for name in columns))
    labels_df = strings_df.unpivot([], list(columns), "column_name", "label").filter(
        col("label").isNotNull()
    )
    return labels_df.groupBy("column_name", "label").agg(count("*").alias("row_count"))


def index_labels(
    counts_df: DataFrame, group_cols: Sequence[str] = ("column_name",)
) -> DataFrame:
    """Add ``label_index`` to label counts. Scales to high-cardinality columns."""
    indexed_df = number_within_groups(
        counts_df, group_cols, [desc("row_count"), asc("label")], "label_index"
    )
    return indexed_df.withColumn("label_index", col("label_index").cast("int"))


def collect_vocabularies(
    df: DataFrame, columns: Sequence[str], max_labels: int | None = None
) -> Vocabulary | None:
    """Collect vocabularies to the driver in one scan. Return None if the total label count exceeds ``max_labels``."""
    counts_df = label_counts(df, columns)
    counts = (
        counts_df if max_labels is None else counts_df.limit(max_labels + 1)
    ).collect()
    if max_labels is not None and len(counts) > max_labels:
        return None
    counts.sort(key=lambda row: (-row.row_count, row.label))
    return {
        column: {
            row.label: row.row_count for row in counts if row.column_name == column
        }
        for column in columns
    }


def with_category_codes(
    df: DataFrame,
    columns: Sequence[str],
    learn_from: DataFrame | None = None,
    max_labels: int = MAX_LABELS_IN_MEMORY,
) -> DataFrame:
    """Add ``COLUMN_index`` for each column. Null and unseen values are encoded as null.

    The encoding is fitted on ``learn_from``, which defaults to ``df``. Up to ``max_labels`` labels are indexed on the
    driver and broadcast if they fit the broadcast size limit. Otherwise they are indexed and joined on the cluster.
    """
    source_df = df if learn_from is None else learn_from
    vocabularies = collect_vocabularies(source_df, columns, max_labels)
    result_columns = [*df.columns, *(f"{column}_index" for column in columns)]
    for column in columns:
        if (
            vocabularies is None
            or sum(len(label.encode()) for label in vocabularies[column])
            > MAX_BROADCAST_BYTES
        ):
            df = _skew_join_codes(df, column, source_df)
        else:
            df = _broadcast_join_codes(df, column, vocabularies[column])
    return df.select(*result_columns)


def _broadcast_join_codes(
    df: DataFrame, column: str, labels: Iterable[str]
) -> DataFrame:
    index_col = f"{column}_index"
    code_rows = [
        {"_label": label, index_col: code} for code, label in enumerate(labels)
    ]
    codes_df = local_frame(
        df.sparkSession, code_rows, f"_label string, `{index_col}` int"
    )
    return df.withColumn("_label", col(column).cast("string")).join(
        broadcast(codes_df), "_label", "left"
    )


def _skew_join_codes(df: DataFrame, column: str, source_df: DataFrame) -> DataFrame:
    codes_df = index_labels(label_counts(source_df, [column])).select(
        col("label").alias("_label"),
        col("row_count").alias("_rows"),
        col("label_index").alias(f"{column}_index"),
    )
    return join_summary(
        df.withColumn("_label", col(column).cast("string")), codes_df, "_label", "_rows"
    ).drop("_rows")
