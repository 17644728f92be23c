"""Grid search with a train/validation split or cross-validation.

MLlib's tuners re-encode the data for every parameter set. Here it is encoded once, and fits run in parallel.
Each parameter set is fitted separately, except that boosted models differing only in ``maxIter`` share a fit. Folds
are derived from row keys, so they are identical across parameter sets and task retries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from statistics import fmean

from pyspark.ml import Model, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, when, xxhash64

from millrace.errors import NothingToLearnError
from millrace.ml.evaluation import task_metrics
from millrace.ml.nested import with_staged_predictions
from millrace.ml.scoring import with_outputs
from millrace.ml.task import Task
from millrace.ml.tracking import Run, autolog_model, autologged_run
from millrace.ml.training import Learner, TrainingSet
from millrace.operators.execution import in_parallel
from millrace.operators.splits import DEFAULT_SEED, uniform_draw

VALIDATION_SHARE = 0.2

# Even in a large fit, the last tasks of each tree level leave cores idle. A second fit uses them if memory allows.
MIN_PARALLEL_TRIALS = 2

_LOWER_IS_BETTER = {"rmse", "error_rate"}
_PARAM_COLUMN_NAMES = {
    "maxDepth": "max_depth",
    "maxBins": "max_bins",
    "maxIter": "rounds",
    "numTrees": "num_trees",
    "minInfoGain": "min_info_gain",
}


@dataclass(frozen=True)
class ModelFamily:
    """A model type and its hyperparameter grid."""

    name: str
    learner: Learner
    grid: Mapping[str, Sequence]

    @property
    def settings(self) -> list[dict]:
        """All parameter sets in the grid. When scores tie, the earliest in this list is selected."""
        return [dict(zip(self.grid, values)) for values in product(*self.grid.values())]


@dataclass(frozen=True)
class Trial:
    """Validation metrics for one parameter set on one held-out fold."""

    family: str
    setting: dict
    fold: int
    metrics: dict


@dataclass(frozen=True)
class TuningResult:
    """A family's best parameter set, with the model refitted on the full training set."""

    family: str
    setting: dict
    validation_score: float
    model: PipelineModel


def setting_columns(params: Mapping) -> dict:
    """Rename MLlib parameters to the names used in reports and the run log."""
    return {
        _PARAM_COLUMN_NAMES.get(name, name): value for name, value in params.items()
    }


def validation_fold(
    task: Task, share: float = VALIDATION_SHARE, seed: int = DEFAULT_SEED
) -> list[Column]:
    """Return a single fold predicate that holds out a random fraction of the rows."""
    return [uniform_draw([task.key], seed, "validation") < share]


def cross_validation_folds(
    task: Task, num_folds: int, seed: int = DEFAULT_SEED
) -> list[Column]:
    """Return predicates for folds of roughly equal size, with every row in exactly one fold."""
    return [
        floor(uniform_draw([task.key], seed, "fold") * num_folds) == fold
        for fold in range(num_folds)
    ]


def ensure_nonempty_folds(data: TrainingSet, folds: Sequence[Column]) -> list[Column]:
    """Pin one row to each fold so that no training or validation split is empty.

    With a single fold, a second row is pinned to the training split.
    """
    min_rows, key = max(2, len(folds)), data.task.key
    sampled_rows = (
        data.vectors.select(xxhash64(key).alias("draw")).orderBy("draw").take(min_rows)
    )
    pinned_hashes = sorted({row.draw for row in sampled_rows})
    if len(pinned_hashes) < min_rows:
        raise NothingToLearnError(
            f"{data.size} usable rows are too few to both learn and validate"
        )
    key_hash = xxhash64(key)
    return [
        when(key_hash.isin(pinned_hashes), key_hash == fold_hash).otherwise(fold)
        for fold_hash, fold in zip(pinned_hashes, folds)
    ]


def run_trials(
    data: TrainingSet, families: Sequence[ModelFamily], folds: Sequence[Column]
) -> list[Trial]:
    """Evaluate each family's parameter sets on every fold. Raises if there are too few rows to fill the folds."""
    with data.cached():
        return _run_trials(data, families, folds)


def _run_trials(
    data: TrainingSet, families: Sequence[ModelFamily], folds: Sequence[Column]
) -> list[Trial]:
    folds = ensure_nonempty_folds(data, folds)
    spark = data.vectors.sparkSession
    train_sets = data.outside(folds)

    def fit_and_evaluate(spec: _FitSpec) -> list[Trial]:
        return spec.trials(
            train_sets[spec.fold].fit(spec.learner),
            data.vectors.filter(folds[spec.fold]),
            data.task,
        )

    specs = [
        spec
        for family in families
        for fold in range(len(folds))
        for spec in _plan_fits(family, fold)
    ]
    specs.sort(key=lambda spec: spec.passes, reverse=True)
    parallelism = max(
        min(train_set.parallel_fits for train_set in train_sets), MIN_PARALLEL_TRIALS
    )
    return [
        trial
        for trials in in_parallel(spark, fit_and_evaluate, specs, parallelism)
        for trial in trials
    ]


def mean_score(
    trials: Sequence[Trial], family: ModelFamily, params: dict, metric: str
) -> float:
    """Average a parameter set's metric across folds."""
    return fmean(
        trial.metrics[metric]
        for trial in trials
        if (trial.family, trial.setting) == (family.name, params)
    )


def best_setting(trials: Sequence[Trial], family: ModelFamily, metric: str) -> dict:
    return _metric_selector(metric)(
        family.settings, key=lambda params: mean_score(trials, family, params, metric)
    )


def tune(
    data: TrainingSet,
    families: Sequence[ModelFamily],
    folds: Sequence[Column],
    metric: str,
) -> list[TuningResult]:
    """Find each family's best parameter set and refit it on the full training set.

    Autologging records each parameter set as a trial, and the overall best with its model on the parent run.
    """

    def refit(family: ModelFamily) -> TuningResult:
        params = best_setting(trials, family, metric)
        model = data.pipeline(data.fit(family.learner.with_params(**params)))
        return TuningResult(
            family.name, params, mean_score(trials, family, params, metric), model
        )

    def log_result(run: Run, family: ModelFamily, params: dict) -> None:
        score = mean_score(trials, family, params, metric)
        run.log_params(
            {
                "family": family.name,
                **setting_columns({**family.learner.params, **params}),
            }
        )
        run.log_metrics({f"validation_{metric}": score, "training_rows": data.size})

    with data.cached():
        trials = _run_trials(data, families, folds)
        results = in_parallel(
            data.vectors.sparkSession, refit, families, data.parallel_fits
        )
    if search_run := autologged_run():
        for family in families:
            for params in family.settings:
                log_result(search_run.start_trial(), family, params)
        family, best = _metric_selector(metric)(
            zip(families, results), key=lambda pair: pair[1].validation_score
        )
        log_result(search_run, family, best.setting)
        autolog_model(best.model, data.size)
    return results


def _metric_selector(metric: str) -> Callable:
    return min if metric in _LOWER_IS_BETTER else max


@dataclass(frozen=True)
class _FitSpec:
    """One fit on a fold's training split. It uses the last of ``settings``; any others have fewer boosting rounds."""

    family: ModelFamily
    fold: int
    settings: list[dict]

    @property
    def learner(self) -> Learner:
        return self.family.learner.with_params(**self.settings[-1])

    @property
    def passes(self) -> int:
        """Estimated number of passes over the data, used to start the longest fits first and avoid stragglers."""
        return self.learner.params.get("maxDepth", 1) * self.learner.params.get(
            "maxIter", 1
        )

    def trials(self, model: Model, validation_df: DataFrame, task: Task) -> list[Trial]:
        param_sets = {
            f"_setting_{index}": params for index, params in enumerate(self.settings)
        }
        if len(param_sets) == 1:
            predictions = with_outputs(model, validation_df, predictionCol="_setting_0")
        else:
            tree_counts = {
                name: params["maxIter"] for name, params in param_sets.items()
            }
            predictions = with_staged_predictions(model, validation_df, tree_counts)
        unpivoted_df = predictions.unpivot(
            task.label, list(param_sets), "setting", "prediction"
        )
        results = [
            row.asDict()
            for row in sorted(
                task_metrics(unpivoted_df, task, by=["setting"]).collect()
            )
        ]
        return [
            Trial(
                self.family.name, param_sets[metrics.pop("setting")], self.fold, metrics
            )
            for metrics in results
        ]


def _plan_fits(family: ModelFamily, fold: int) -> list[_FitSpec]:
    staged_param = "maxIter" if family.learner.is_boosting else None
    groups: dict[tuple, list[dict]] = {}
    for params in sorted(
        family.settings, key=lambda params: params.get(staged_param, 0)
    ):
        groups.setdefault(
            tuple(value for name, value in params.items() if name != staged_param), []
        ).append(params)
    return [_FitSpec(family, fold, param_sets) for param_sets in groups.values()]
