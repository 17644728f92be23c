"""Inspection of fitted pipelines, based on the model itself rather than its training configuration."""

from pyspark.ml import PredictionModel, Transformer
from pyspark.ml.classification import ClassificationModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from millrace.errors import JobError
from millrace.ml.scoring import load_model, model_features
from millrace.sources.local import local_frame

STAGE_SCHEMA = (
    "stage_index int, stage_type string, inputs array<string>, output string, categories array<string>, "
    "label string, max_depth int, num_trees int, max_bins int"
)


def stage_params(stage: Transformer) -> dict:
    """Return the stage's explicit and default parameter values, keyed by name."""
    return {param.name: value for param, value in stage.extractParamMap().items()}


def describe_stage(stage: Transformer) -> dict:
    """Return a stage's type, input and output columns, and any other applicable ``STAGE_SCHEMA`` fields."""
    params = stage_params(stage)
    if isinstance(stage, PredictionModel):
        return {
            "stage_type": (
                "classifier" if isinstance(stage, ClassificationModel) else "regressor"
            ),
            "inputs": [params["featuresCol"]],
            "output": params["predictionCol"],
            "label": params["labelCol"],
            "max_depth": params.get("maxDepth"),
            "num_trees": getattr(stage, "getNumTrees", None),
            "max_bins": params.get("maxBins"),
        }
    columns = {
        "inputs": (
            [params["inputCol"]] if "inputCol" in params else params.get("inputCols")
        ),
        "output": params.get("outputCol"),
    }
    if isinstance(stage, StringIndexerModel):
        return {"stage_type": "indexer", **columns, "categories": list(stage.labels)}
    return {
        "stage_type": (
            "assembler" if isinstance(stage, VectorAssembler) else type(stage).__name__
        ),
        **columns,
    }


def stage_report(spark: SparkSession, model_path: str) -> DataFrame:
    """Describe each stage of a saved model: its type, columns, learned categories and tree parameters."""
    stages = enumerate(load_model(model_path).stages)
    rows = [{"stage_index": index, **describe_stage(stage)} for index, stage in stages]
    return local_frame(spark, rows, STAGE_SCHEMA)


def feature_importance(spark: SparkSession, model_path: str) -> DataFrame:
    """Rank the features of a saved tree model by impurity-based importance."""
    model = load_model(model_path)
    if not hasattr(model.stages[-1], "featureImportances"):
        raise JobError(
            f"{model_path} is no tree model, so it has no feature importances"
        )
    importances = zip(
        model_features(model), model.stages[-1].featureImportances.toArray().tolist()
    )
    ranked = enumerate(
        sorted(importances, key=lambda pair: (-pair[1], pair[0])), start=1
    )
    rows = [
        {"rank": rank, "feature": feature, "importance": importance}
        for rank, (feature, importance) in ranked
    ]
    return local_frame(spark, rows, "rank int, feature string, importance double")
