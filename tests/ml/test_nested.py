from pyspark.ml.classification import GBTClassifier

from millrace.ml.nested import with_staged_predictions
from millrace.ml.training import Learner, build_training_set
from millrace.plans.credit.models import CLOSURE_TASK
from millrace.sources.parquet import read_table
from tests.support import assert_same_rows


def test_staged_predictions_match_models_fitted_with_fewer_iterations(
    spark, medium_dir
):
    training_set = build_training_set(
        read_table(spark, medium_dir, "credit_records"), CLOSURE_TASK
    )
    learner = Learner(GBTClassifier, {"maxDepth": 1, "stepSize": 1.0})
    iterations = {"few": 2, "some": 5, "whole": 8}
    models = {
        name: training_set.fit(learner.with_params(maxIter=count))
        for name, count in iterations.items()
    }
    staged_df = with_staged_predictions(
        models["whole"], training_set.vectors, iterations
    )
    for name, model in models.items():
        expected_df = model.transform(training_set.vectors).selectExpr(
            "credit_id", f"prediction AS {name}"
        )
        assert_same_rows(staged_df.select("credit_id", name), expected_df.toArrow())
