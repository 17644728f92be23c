"""Task definition, candidate models and hyperparameter grids for bot detection."""

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)

from millrace.ml.search import ModelFamily
from millrace.ml.task import Task
from millrace.ml.training import Learner

BOT_TASK = Task(
    key="session_id",
    label="is_bot",
    features=(
        "user_type",
        "duration",
        "platform",
        "item_info_events",
        "select_item_events",
        "make_order_events",
        "events_per_min",
    ),
    categories=("user_type", "platform"),
)

STANDARD_FOREST = Learner(
    RandomForestClassifier, {"numTrees": 20, "maxDepth": 5, "maxBins": 32}
)
INTERPRETABLE_TREE = Learner(DecisionTreeClassifier, {"maxDepth": 5, "maxBins": 32})
RIDGE_LOGISTIC_REGRESSION = Learner(
    LogisticRegression, {"regParam": 0.01, "maxIter": 500}
)

TRAIN_VALIDATION_FAMILIES = (
    ModelFamily(
        "random_forest",
        STANDARD_FOREST,
        {"maxDepth": [5, 10], "numTrees": [20, 50], "maxBins": [32, 64]},
    ),
    ModelFamily(
        "logistic_regression",
        Learner(LogisticRegression),
        {"regParam": [0.01, 0.1], "elasticNetParam": [0.0, 0.5, 1.0]},
    ),
    ModelFamily(
        "decision_tree",
        Learner(DecisionTreeClassifier),
        {"maxDepth": [5, 10], "maxBins": [32, 64]},
    ),
    ModelFamily(
        "boosted_trees",
        Learner(GBTClassifier),
        {"maxDepth": [5, 10], "maxIter": [10, 20]},
    ),
)

NUM_FOLDS = 2
TREE_PARAM_GRID = {"maxDepth": [2, 5, 10], "maxBins": [10, 20, 40]}
DECISION_TREE_FAMILY = ModelFamily(
    "dt", Learner(DecisionTreeClassifier), TREE_PARAM_GRID
)
CROSS_VALIDATED_FAMILIES = (
    DECISION_TREE_FAMILY,
    ModelFamily("rf", STANDARD_FOREST, TREE_PARAM_GRID),
    ModelFamily("gbt", Learner(GBTClassifier, {"maxIter": 20}), TREE_PARAM_GRID),
)
