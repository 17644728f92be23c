"""Row-level validation rules. Violations can be counted for a report or attached to rows for quarantining."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from millrace.errors import JobError
from millrace.functions.logic import matching_condition_names
from millrace.operators.skew import join_summary
from millrace.quality.metrics import (
    Metric,
    compute_metrics,
    find_duplicate_values,
    size,
)
from millrace.sources.local import local_frame

LookupTables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class RowRule:
    """A rule violated when a SQL condition is true. A null result is not a violation."""

    name: str
    broken_when: str

    def mark(
        self, df: DataFrame, flag_column: str, lookup_tables: LookupTables
    ) -> DataFrame:
        return df.withColumn(flag_column, expr(self.broken_when))


@dataclass(frozen=True)
class LookupRule:
    """A rule violated when a column's value is null or missing from the named lookup table."""

    name: str
    column: str
    code_list: str
    code_column: str

    def mark(
        self, df: DataFrame, flag_column: str, lookup_tables: LookupTables
    ) -> DataFrame:
        lookup_df = (
            lookup_tables[self.code_list]
            .select(col(self.code_column).alias("_listed"))
            .distinct()
        )
        joined_df = df.join(lookup_df, col(self.column) == col("_listed"), "left")
        return joined_df.withColumn(flag_column, col("_listed").isNull()).drop(
            "_listed"
        )


@dataclass(frozen=True)
class UniqueRule:
    """A rule violated by every row whose non-null value in a column is duplicated."""

    name: str
    column: str

    @property
    def violations(self) -> Metric:
        """A metric that counts violating rows from value counts, without flagging individual rows."""
        duplicate_count_sql = (
            "coalesce(sum(occurrences) FILTER (WHERE occurrences > 1), 0)"
        )
        return Metric(
            "Column", self.name, "Violations", duplicate_count_sql, self.column
        )

    def mark(
        self, df: DataFrame, flag_column: str, lookup_tables: LookupTables
    ) -> DataFrame:
        duplicates_df = find_duplicate_values(df, self.column).toDF(
            self.column, flag_column
        )
        return join_summary(
            df, duplicates_df, self.column, size=flag_column
        ).withColumn(flag_column, col(flag_column).isNotNull())


Rule = RowRule | LookupRule | UniqueRule

_RULE_CLASSES = {"row": RowRule, "listed": LookupRule, "unique": UniqueRule}


def rules_from_json(json_text: str) -> list[Rule]:
    """Parse ``[{"kind": "row" | "listed" | "unique", "name": ..., ...}]``; the other keys are the rule's fields."""
    try:
        return [
            _RULE_CLASSES[spec.pop("kind")](**spec) for spec in json.loads(json_text)
        ]
    except (AttributeError, KeyError, TypeError, ValueError) as error:
        raise JobError(f"The rules cannot be read: {error!r}") from error


def with_violations(
    df: DataFrame, rules: Sequence[Rule], lookup_tables: LookupTables | None = None
) -> DataFrame:
    """Add a ``violations`` column with the names of the rules each row violates, in rule order."""
    flag_columns = _get_flag_column_names(rules)
    violated_rules = matching_condition_names(
        {rule.name: col(flag) for rule, flag in flag_columns.items()}
    )
    return _with_violation_flags(df, flag_columns, lookup_tables).select(
        *df.columns, violated_rules.alias("violations")
    )


def count_violations(
    df: DataFrame, rules: Sequence[Rule], lookup_tables: LookupTables | None = None
) -> DataFrame:
    """Return one row per rule: ``rule, violations, compliance, status``.

    Uniqueness violations are counted by grouping on the rule's column alone. All other rules share a single scan
    without a shuffle.
    """
    flag_columns = _get_flag_column_names(rules)
    row_level_flags = {
        rule: flag
        for rule, flag in flag_columns.items()
        if not isinstance(rule, UniqueRule)
    }
    violation_metrics = {
        rule: (
            Metric("Dataset", rule.name, "Violations", f"count_if({flag})")
            if rule in row_level_flags
            else rule.violations
        )
        for rule, flag in flag_columns.items()
    }
    counts = compute_metrics(
        _with_violation_flags(df, row_level_flags, lookup_tables),
        [size(), *violation_metrics.values()],
    )
    row_count = counts[size()]
    report_rows = [
        {
            "rule": rule.name,
            "violations": int(counts[metric]),
            "compliance": (
                (row_count - counts[metric]) / row_count if row_count else None
            ),
            "status": "Failure" if counts[metric] else "Success",
        }
        for rule, metric in violation_metrics.items()
    ]
    return local_frame(
        df.sparkSession,
        report_rows,
        "rule string, violations bigint, compliance double, status string",
    )


def _get_flag_column_names(rules: Sequence[Rule]) -> dict[Rule, str]:
    if not rules or len({rule.name for rule in rules}) < len(rules):
        raise JobError("At least one rule is needed, and no two may share a name")
    return {rule: f"_broken_{index}" for index, rule in enumerate(rules)}


def _with_violation_flags(
    df: DataFrame, flag_columns: Mapping[Rule, str], lookup_tables: LookupTables | None
) -> DataFrame:
    for rule, flag in flag_columns.items():
        df = rule.mark(df, flag, lookup_tables or {})
    return df
