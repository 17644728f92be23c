"""Data quality checks: named groups of metric constraints, each with a severity level."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, get

from millrace.errors import ChecksFailedError, JobError
from millrace.functions.logic import quoted, sql_text
from millrace.quality import metrics
from millrace.quality.metrics import MetricValues, Metric
from millrace.sources.local import local_frame

# A SQL predicate on a column named ``value``, or a function that maps that column to a boolean Column.
Assertion = str | Callable[[Column], Column]

RESULT_SCHEMA = (
    "check_name string, check_level string, check_status string, constraint_name string, constraint_status string, "
    "value double, constraint_message string"
)

_ALL_ROWS_ASSERTION = "value = 1"


class Level(StrEnum):
    """The severity of a check, reported as its status when any of its constraints fails."""

    WARNING = "Warning"
    ERROR = "Error"


@dataclass(frozen=True)
class Constraint:
    """An assertion on a single metric. Fails if the metric value is null or missing."""

    name: str
    metric: Metric
    assertion: Assertion = _ALL_ROWS_ASSERTION

    @property
    def condition(self) -> Column:
        """The assertion, applied to a column named ``value``."""
        return (
            expr(self.assertion)
            if isinstance(self.assertion, str)
            else self.assertion(col("value"))
        )


@dataclass(frozen=True)
class Check:
    name: str
    level: Level
    constraints: Sequence[Constraint]


def has_size(assertion: Assertion) -> Constraint:
    return Constraint("size", metrics.size(), assertion)


def has_max(column: str, assertion: Assertion) -> Constraint:
    return Constraint(f"max_{column}", metrics.maximum(column), assertion)


def is_complete(column: str, assertion: Assertion = _ALL_ROWS_ASSERTION) -> Constraint:
    return Constraint(f"complete_{column}", metrics.completeness(column), assertion)


def is_unique(column: str, assertion: Assertion = _ALL_ROWS_ASSERTION) -> Constraint:
    """Build a uniqueness constraint on the column. Nulls are ignored."""
    return Constraint(f"unique_{column}", metrics.uniqueness(column), assertion)


def satisfies(
    name: str, condition: str, assertion: Assertion = _ALL_ROWS_ASSERTION
) -> Constraint:
    """Build a constraint on the fraction of rows that satisfy a SQL condition."""
    return Constraint(name, metrics.compliance(name, condition), assertion)


def is_non_negative(
    column: str, assertion: Assertion = _ALL_ROWS_ASSERTION
) -> Constraint:
    """Build a constraint that the column's values are non-negative. Nulls count as valid."""
    return satisfies(
        f"non_negative_{column}",
        f"{quoted(column)} IS NULL OR {quoted(column)} >= 0",
        assertion,
    )


def is_contained_in(
    column: str, allowed: Sequence[str], assertion: Assertion = _ALL_ROWS_ASSERTION
) -> Constraint:
    """Build a constraint that the column's values are in ``allowed``. Nulls count as valid."""
    condition = f"{quoted(column)} IS NULL OR {quoted(column)} IN ({', '.join(map(sql_text, allowed))})"
    return satisfies(f"allowed_{column}", condition, assertion)


_CONSTRAINT_BUILDERS = {
    builder.__name__: builder
    for builder in (
        has_size,
        has_max,
        is_complete,
        is_unique,
        satisfies,
        is_non_negative,
        is_contained_in,
    )
}


def checks_from_json(json_text: str) -> list[Check]:
    """Parse ``[{"name", "level", "constraints": [{"kind": "has_max", "column": ..., "assertion": ...}]}]``."""

    def build_constraint(kind: str, **kwargs) -> Constraint:
        return _CONSTRAINT_BUILDERS[kind](**kwargs)

    try:
        return [
            Check(
                check["name"],
                Level(check["level"]),
                [build_constraint(**spec) for spec in check["constraints"]],
            )
            for check in json.loads(json_text)
        ]
    except (KeyError, TypeError, ValueError) as error:
        raise JobError(f"The checks cannot be read: {error!r}") from error


@dataclass(frozen=True)
class Verification:
    """The result of running checks. ``errors`` maps each metric that could not be computed to its analysis error."""

    spark: SparkSession
    checks: Sequence[Check]
    measured: MetricValues
    errors: dict[Metric, str]

    def metrics(self) -> DataFrame:
        """Return the computed metrics as ``entity, instance, name, value``."""
        return metrics.metrics_to_dataframe(self.spark, self.measured)

    def results(self) -> DataFrame:
        """Return one row per constraint with its value, status and message, and the status of its check."""
        passed = self._verdicts()
        rows = [
            {
                "check_name": check.name,
                "check_level": check.level.value,
                "check_status": (
                    "Success"
                    if all(map(passed.get, check.constraints))
                    else check.level.value
                ),
                "constraint_name": constraint.name,
                "constraint_status": "Success" if passed[constraint] else "Failure",
                "value": self.measured.get(constraint.metric),
                "constraint_message": (
                    "" if passed[constraint] else self._complaint(constraint)
                ),
            }
            for check in self.checks
            for constraint in check.constraints
        ]
        return local_frame(self.spark, rows, RESULT_SCHEMA)

    def _verdicts(self) -> dict[Constraint, bool]:
        constraints = [
            constraint for check in self.checks for constraint in check.constraints
        ]
        rows = [
            {"place": index, "value": self.measured.get(constraint.metric)}
            for index, constraint in enumerate(constraints)
        ]
        passed_expr = get(
            array(*(constraint.condition for constraint in constraints)), "place"
        )
        evaluated_df = local_frame(self.spark, rows, "place int, value double").select(
            "place", "value", passed_expr
        )
        return {
            constraints[index]: value is not None and bool(passed)
            for index, value, passed in evaluated_df.collect()
        }

    def _complaint(self, constraint: Constraint) -> str:
        metric = constraint.metric
        metric_label = f"{metric.name}({metric.instance})"
        if metric in self.errors:
            return f"{metric_label} cannot be measured: {self.errors[metric]}"
        if self.measured[metric] is None:
            return f"{metric_label} is undefined"
        expectation = (
            constraint.assertion
            if isinstance(constraint.assertion, str)
            else "the assertion"
        )
        return f"{metric_label} is {self.measured[metric]}, which does not satisfy {expectation}"


def run_checks(df: DataFrame, checks: Sequence[Check]) -> Verification:
    """Compute the checks' metrics. An analysis error, such as a missing column, fails only the affected constraints."""
    required_metrics = [
        constraint.metric for check in checks for constraint in check.constraints
    ]
    if not required_metrics:
        raise JobError("There is no constraint to verify")
    errors = {
        metric: error
        for metric in required_metrics
        if (error := _get_analysis_error(df, metric))
    }
    metric_values = metrics.compute_metrics(
        df, [metric for metric in required_metrics if metric not in errors]
    )
    return Verification(df.sparkSession, checks, metric_values, errors)


def require_no_errors(results_df: DataFrame) -> None:
    """Raise ``ChecksFailedError`` if :meth:`Verification.results` contains a failed Error-level constraint."""
    failed_df = results_df.filter(
        (col("check_level") == Level.ERROR.value)
        & (col("constraint_status") == "Failure")
    )
    if messages := [row.constraint_message for row in failed_df.collect()]:
        raise ChecksFailedError("; ".join(messages))


def _get_analysis_error(df: DataFrame, metric: Metric) -> str | None:
    try:
        metric.input_from(df).agg(metric.value)
    except AnalysisException as error:
        return str(error).splitlines()[0]
    return None
