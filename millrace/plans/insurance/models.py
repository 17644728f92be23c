"""Accident prediction task definition and gradient-boosted tree hyperparameters."""

from pyspark.ml.classification import GBTClassifier

from millrace.ml.search import ModelFamily
from millrace.ml.task import Task
from millrace.ml.training import Learner

MODEL_NAME = "car_accident"

ACCIDENT_TASK = Task(
    key="driver_id",
    label="has_car_accident",
    features=(
        "age",
        "sex",
        "car_class",
        "driving_experience",
        "speeding_penalties",
        "parking_penalties",
        "total_car_accident",
    ),
    categories=("sex", "car_class"),
)

SHALLOW_BOOSTING = Learner(GBTClassifier, {"maxDepth": 3, "maxIter": 30, "maxBins": 32})
STANDARD_BOOSTING = Learner(
    GBTClassifier, {"maxDepth": 5, "maxIter": 20, "maxBins": 16}
)
BOOSTING_FAMILY = ModelFamily(
    "boosted_trees",
    Learner(GBTClassifier),
    {"maxDepth": [3, 5], "maxIter": [20, 30], "maxBins": [16, 32]},
)
