"""Test helpers for building small inputs, comparing results and inspecting Spark execution."""

import math
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.sources.local import local_frame


class Stop(Exception):
    """Raised to simulate a job being killed."""


def create_df(spark: SparkSession, schema: str, *rows: Sequence) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return local_frame(spark, [dict(zip(columns, row)) for row in rows], schema)


def write_rows(path: Path, schema: str, rows: Iterable[Mapping]) -> str:
    """Write dicts to a single Parquet file; missing keys become null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema))),
        path,
    )
    return str(path)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    return sorted(
        (tuple(row[name] for name in columns or row) for row in collect_dicts(df)),
        key=_sort_key,
    )


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and float rounding caused by summation order."""
    assert actual.columns == expected.column_names
    actual_rows = collect_sorted_tuples(actual)
    expected_rows = sorted(
        (tuple(row.values()) for row in expected.to_pylist()), key=_sort_key
    )
    assert actual_rows == [tuple(map(_approx_if_float, row)) for row in expected_rows]


def get_physical_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_shuffles(df: DataFrame) -> int:
    return get_physical_plan(df).count(") Exchange\n")


def get_shuffled_columns(df: DataFrame) -> list[dict[str, str]]:
    """Return the column names and types of each shuffle in the physical plan, upstream first."""

    def iter_shuffle_schemas(node) -> Iterable[dict[str, str]]:
        for index in range(node.children().size()):
            yield from iter_shuffle_schemas(node.children().apply(index))
        if node.nodeName() == "Exchange":
            yield {
                field.name(): field.dataType().simpleString()
                for field in node.schema().fields()
            }

    return list(
        iter_shuffle_schemas(df._jdf.queryExecution().executedPlan().initialPlan())
    )


def has_group_limit_before_shuffle(df: DataFrame) -> bool:
    """Return whether map tasks shuffle only their top rows per key, which limits skew from hot keys."""
    return bool(
        re.search(r"Exchange \(\d+\)[\s:]+\+- WindowGroupLimit", get_physical_plan(df))
    )


def count_jobs_started(spark: SparkSession, action: Callable[[], object]) -> int:
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    action()
    return scheduler.numTotalJobs() - jobs_before


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of input rows its Spark jobs scanned."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
    )
    stages = map(
        tracker.getStageInfo,
        {stage_id for job in jobs if job for stage_id in job.stageIds},
    )
    # Spark evicts skipped stages from the status store early, so their info may be missing.
    executed_stage_ids = [
        stage.stageId for stage in stages if stage and stage.numCompletedTasks
    ]
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in executed_stage_ids
    )


def data_files(path: Path | str) -> list[Path]:
    return sorted(Path(path).rglob("part-*"))


def raise_on_nth_call(
    monkeypatch: pytest.MonkeyPatch, target, name: str, call_number: int
) -> None:
    """Patch a function to raise :class:`Stop` instead of running on its n-th call (1-based)."""
    original, calls = getattr(target, name), []

    def wrapper(*args, **kwargs):
        calls.append(args)
        if len(calls) == call_number:
            raise Stop(name)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def _sort_key(row: Sequence) -> list:
    def value_sort_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.7g}"))
        return (0, 0) if value is None else (1, value)

    return [value_sort_key(value) for value in row]
