"""Save, load and apply fitted pipelines. Scoring is a projection, with no refitting or shuffle."""

from pyspark.ml import Model, PipelineModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from millrace.functions.logic import all_of
from millrace.functions.numeric import all_finite
from millrace.ml.task import Task
from millrace.sources.files import require_safe_overwrite

_OUTPUT_PARAMS = ("predictionCol", "rawPredictionCol", "probabilityCol", "leafCol")


def save_model(model: PipelineModel, path: str) -> None:
    """Save all pipeline stages, including the category encodings, overwriting any existing model."""
    require_safe_overwrite(SparkSession.active(), path, "metadata|stages")
    model.write().overwrite().save(str(path))


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(str(path))


def model_vocabulary(model: PipelineModel) -> dict[str, list[str]]:
    """Return the model's labels for each categorical column, in index order."""
    return {indexer.getInputCol(): list(indexer.labels) for indexer in _indexers(model)}


def model_features(model: PipelineModel) -> list[str]:
    """Return the model's raw input columns, in feature vector order."""
    source_columns = {
        indexer.getOutputCol(): indexer.getInputCol() for indexer in _indexers(model)
    }
    return [source_columns.get(name, name) for name in _assembled_columns(model)]


def can_score(model: PipelineModel) -> Column:
    """Return true for encoded rows with only finite features and no unseen categories; never null."""
    category_checks = [
        col(indexer.getOutputCol()) < len(indexer.labels)
        for indexer in _indexers(model)
    ]
    return all_of([*category_checks, all_finite(_assembled_columns(model))])


def with_outputs(predictor: Model, features_df: DataFrame, **columns: str) -> DataFrame:
    """Apply a predictor, adding only the requested output columns, such as ``predictionCol="y_pred"``."""
    names = [name for name in _OUTPUT_PARAMS if predictor.hasParam(name)]
    return predictor.transform(
        features_df, {predictor.getParam(name): columns.get(name, "") for name in names}
    )


def positive_probability() -> Column:
    """Extract the probability of class 1 from a classifier's output."""
    return vector_to_array(col("probability"))[1]


def score_rows(
    model: PipelineModel | None, df: DataFrame, probability: bool = False
) -> DataFrame:
    """Add ``scored``, optionally the ``probability`` of class 1, and ``prediction`` to every row.

    Rows that cannot be scored are kept with null outputs. If ``model`` is None, this applies to every row.
    """
    outputs = {"probability": positive_probability()} if probability else {}
    outputs["prediction"] = col("prediction")
    if model is None:
        return df.withColumns(
            {"scored": lit(False), **dict.fromkeys(outputs, lit(None).cast("double"))}
        )
    results = [
        when(col("scored"), value).alias(name) for name, value in outputs.items()
    ]
    return (
        model.transform(df)
        .withColumn("scored", can_score(model))
        .select(*df.columns, "scored", *results)
    )


def score_labelled(
    model: PipelineModel | None, df: DataFrame, task: Task, probability: bool = False
) -> DataFrame:
    """Apply :func:`score_rows` for evaluation, keeping only usable rows with no unseen categories."""
    return (
        score_rows(model, task.usable(df), probability).filter("scored").drop("scored")
    )


def _indexers(model: PipelineModel) -> list[StringIndexerModel]:
    return [stage for stage in model.stages if isinstance(stage, StringIndexerModel)]


def _assembled_columns(model: PipelineModel) -> list[str]:
    return next(
        stage for stage in model.stages if isinstance(stage, VectorAssembler)
    ).getInputCols()
