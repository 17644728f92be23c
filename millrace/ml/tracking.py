"""Experiment tracking: a table of run parameters and metrics, with each run's model saved as an artifact."""

import time
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from millrace.errors import ModelNotFoundError
from millrace.ml.inspection import describe_stage, stage_params
from millrace.ml.scoring import load_model, save_model
from millrace.sources.local import local_frame
from millrace.sources.versioned import VersionedTable

FINISHED, FAILED = "FINISHED", "FAILED"

RUN_SCHEMA = (
    "run_id string, experiment string, run_name string, start_time timestamp_ntz, duration_seconds double, "
    "status string, params map<string, string>, metrics map<string, double>, model_path string"
)

_active_autolog_run: ContextVar["Run | None"] = ContextVar(
    "autologged_run", default=None
)


@dataclass
class Run:
    """The parameters, metrics and model logged so far by a training run."""

    run_id: str
    folder: str
    params: dict[str, str] = field(default_factory=dict)
    metrics: dict[str, float] = field(default_factory=dict)
    model_path: str | None = None
    trials: list["Run"] = field(default_factory=list)

    def log_params(self, params: Mapping) -> None:
        self.params.update(
            {name: str(value) for name, value in params.items() if value is not None}
        )

    def log_metrics(self, metrics: Mapping) -> None:
        self.metrics.update(
            {name: float(value) for name, value in metrics.items() if value is not None}
        )

    def start_trial(self) -> "Run":
        """Start a numbered child run that is committed together with this run."""
        trial = Run(uuid.uuid4().hex, f"{self.folder}/trial_{len(self.trials) + 1}")
        self.trials.append(trial)
        trial.log_params({"parent_run_id": self.run_id, "trial": len(self.trials)})
        return trial

    def log_model(self, model: PipelineModel, all_params: bool = False) -> None:
        """Save the model and log each stage's type and columns, plus all its parameters if ``all_params`` is set."""
        for index, stage in enumerate(model.stages):
            description = describe_stage(stage)
            metadata = {
                name: description.get(name) for name in ("inputs", "output", "label")
            }
            metadata["type"] = type(stage).__name__
            if all_params:
                metadata.update(stage_params(stage))
            self.log_params(
                {f"stage_{index}_{name}": value for name, value in metadata.items()}
            )
        save_model(model, f"{self.folder}/model")
        self.model_path = f"{self.folder}/model"


def autologged_run() -> Run | None:
    """Return the active run inside a :meth:`RunLog.autolog` block, or None outside one."""
    return _active_autolog_run.get()


def autolog_model(model: PipelineModel, training_rows: int) -> None:
    """Log a fitted model and all its parameters to the active autolog run, if any."""
    if run := autologged_run():
        run.log_metrics({"training_rows": training_rows})
        run.log_model(model, all_params=True)


class RunLog:
    """Log of training runs stored in a tracking directory."""

    def __init__(self, spark: SparkSession, tracking_dir: str):
        self._tracking_dir = tracking_dir
        self._table = VersionedTable(spark, f"{tracking_dir}/runs", RUN_SCHEMA)

    @contextmanager
    def start_run(self, experiment: str, run_name: str | None = None) -> Iterator[Run]:
        """Start a run and append it to the log on exit, marking it as failed if the block raises."""
        run_id = uuid.uuid4().hex
        run = Run(run_id, f"{self._tracking_dir}/artifacts/{run_id}")
        row = {
            "experiment": experiment,
            "run_name": run_name,
            "start_time": datetime.now(UTC).replace(tzinfo=None),
        }
        started, status = time.monotonic(), FAILED
        try:
            yield run
            status = FINISHED
        finally:
            trials = [
                row | asdict(trial) | {"run_name": None, "status": FINISHED}
                for trial in run.trials
            ]
            row.update(
                asdict(run), status=status, duration_seconds=time.monotonic() - started
            )
            self._table.commit(
                local_frame(self._table.spark, [row, *trials], RUN_SCHEMA)
            )

    @contextmanager
    def autolog(self, experiment: str, run_name: str | None = None) -> Iterator[Run]:
        """Start a run that logs the parameters, metrics and model from ``fit_model``, ``tune`` and ``evaluate``."""
        with self.start_run(experiment, run_name) as run:
            token = _active_autolog_run.set(run)
            try:
                yield run
            finally:
                _active_autolog_run.reset(token)

    def runs(self) -> DataFrame:
        return self._table.read()

    def load_model(self, run_id: str) -> PipelineModel:
        run = (
            self.runs()
            .filter((col("run_id") == run_id) & col("model_path").isNotNull())
            .first()
        )
        if run is None:
            raise ModelNotFoundError(f"No model was logged by run {run_id}")
        return load_model(run.model_path)

    def finished_run(self, experiment: str, run_name: str) -> Row | None:
        """Return the experiment's earliest finished run with the given name, or None."""
        matching_runs = self.runs().filter(
            (col("experiment") == experiment) & (col("run_name") == run_name)
        )
        return (
            matching_runs.filter(col("status") == FINISHED)
            .orderBy("start_time")
            .first()
        )

    def entries(self) -> DataFrame:
        """Return one row per logged parameter, metric and model, with ``run_id, name, kind`` and a typed value."""
        runs = self.runs()
        params = runs.selectExpr(
            "run_id", "explode(params) AS (name, text_value)", "'param' AS kind"
        )
        metrics = runs.selectExpr(
            "run_id", "explode(metrics) AS (name, metric_value)", "'metric' AS kind"
        )
        models = runs.selectExpr(
            "run_id",
            "'model' AS name",
            "model_path AS text_value",
            "'artifact' AS kind",
        ).dropna()
        entries_df = params.unionByName(models).unionByName(
            metrics, allowMissingColumns=True
        )
        return entries_df.select("run_id", "name", "kind", "text_value", "metric_value")
