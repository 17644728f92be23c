"""Species classifiers."""

import json
import logging
from collections.abc import Sequence
from importlib import resources

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from millrace.errors import NothingToLearnError
from millrace.functions.numeric import all_finite
from millrace.ml.evaluation import classification_metrics
from millrace.ml.external import model_file_prediction, tree_prediction
from millrace.ml.scoring import save_model
from millrace.ml.task import Task
from millrace.ml.training import Learner, category_encoder, fit_model
from millrace.operators.categories import collect_vocabularies, with_category_codes
from millrace.operators.splits import random_split, train_and_test
from millrace.sources.files import overwrites
from millrace.sources.parquet import read_parquet, write_parquet

log = logging.getLogger(__name__)

FEATURE_COLUMNS = ("sepal_length", "sepal_width", "petal_length", "petal_width")
SPECIES_TREE = Learner(DecisionTreeClassifier, {"maxDepth": 3})
SPLIT_FRACTIONS = {"train": 0.75, "test": 0.25}


def get_pretrained_tree() -> dict:
    """Load the decision tree bundled with the package, used when a job specifies no model."""
    return json.loads(
        resources.files(__package__).joinpath("species_tree.json").read_text()
    )


def score_with_external_model(
    flowers_df: DataFrame,
    model_path: str | None = None,
    features: Sequence[str] = FEATURE_COLUMNS,
) -> DataFrame:
    """Return ``sample_id``, the frequency-ordered ``species_index`` and a model file's prediction as ``result``."""
    if model_path:
        prediction = model_file_prediction(
            flowers_df.sparkSession, model_path, features
        )
    else:
        prediction = tree_prediction(get_pretrained_tree(), features)
    indexed_df = with_category_codes(flowers_df, ["species"])
    return indexed_df.select(
        "sample_id", col("species_index").cast("double"), prediction.alias("result")
    )


@overwrites("result_path")
def score_with_model_file(
    spark: SparkSession,
    data_path: str,
    result_path: str,
    model_path: str | None = None,
    features: Sequence[str] = FEATURE_COLUMNS,
) -> DataFrame:
    """Classify every flower with a model file, write the predictions and log their accuracy."""
    flowers_df = read_parquet(spark, data_path, ["sample_id", "species", *features])
    predictions_df = write_parquet(
        score_with_external_model(flowers_df, model_path, features), result_path
    )
    _log_accuracy(predictions_df, "result")
    return predictions_df


@overwrites("model_path")
def fit_species_tree(spark: SparkSession, data_path: str, model_path: str) -> DataFrame:
    """Train a decision tree on 75% of the labelled rows, save it, and score every row whose features are all finite."""
    flowers_df = read_parquet(
        spark, data_path, ["sample_id", "species", *FEATURE_COLUMNS]
    )
    valid_df = flowers_df.filter(all_finite(FEATURE_COLUMNS))
    split_expr = when(col("species").isNull(), "unlabelled").otherwise(col("split"))
    split_df = random_split(valid_df, ["sample_id"], SPLIT_FRACTIONS).withColumn(
        "split", split_expr
    )
    train_df, test_df = train_and_test(split_df)

    labels = collect_vocabularies(train_df, ("species",))["species"]
    if not labels:
        raise NothingToLearnError("No labelled flowers to learn from")
    encoder = category_encoder("species", labels)
    task = Task("sample_id", "species_index", FEATURE_COLUMNS, classes=len(labels))
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_species", labels=list(labels)
    )
    model = PipelineModel(
        [*fit_model(encoder.transform(train_df), task, SPECIES_TREE).stages, decoder]
    )
    save_model(model, model_path)
    _log_accuracy(model.transform(encoder.transform(test_df)), "prediction")
    return model.transform(split_df).select(
        "sample_id", "species", "split", "predicted_species"
    )


def _log_accuracy(predictions_df: DataFrame, prediction_column: str) -> None:
    metrics = classification_metrics(
        predictions_df, "species_index", prediction_column
    ).first()
    log.info(
        "Accuracy %s and error rate %s on %s flowers",
        metrics.accuracy,
        metrics.error_rate,
        metrics.row_count,
    )
