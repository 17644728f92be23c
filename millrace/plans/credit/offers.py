"""Credit offer scoring: one model predicts the amount to offer, and the other its repayment probability."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.ml.scoring import load_model, save_model, score_rows
from millrace.ml.training import fit_model
from millrace.operators.execution import in_parallel
from millrace.plans.credit.models import (
    AMOUNT_FOREST_FAMILY,
    AMOUNT_TASK,
    CLIENT_FEATURES,
    CLOSURE_FOREST_FAMILY,
    CLOSURE_TASK,
)
from millrace.sources.files import overwrites
from millrace.sources.parquet import read_parquet, write_parquet

AMOUNT_FOREST = AMOUNT_FOREST_FAMILY.learner.with_params(maxDepth=9, maxBins=7)
CLOSURE_FOREST = CLOSURE_FOREST_FAMILY.learner.with_params(maxDepth=5, maxBins=4)


def train_and_save_offer_models(
    credits: DataFrame, amount_model_path: str, closure_model_path: str
) -> None:
    """Train both models in parallel on credits with a known amount and outcome, then save them."""
    train_df = CLOSURE_TASK.usable(credits)
    model_specs = [(AMOUNT_TASK, AMOUNT_FOREST), (CLOSURE_TASK, CLOSURE_FOREST)]
    amount_model, closure_model = in_parallel(
        credits.sparkSession, lambda spec: fit_model(train_df, *spec), model_specs
    )
    save_model(amount_model, amount_model_path)
    save_model(closure_model, closure_model_path)


def predict_offers(
    applicants: DataFrame,
    amount_model: PipelineModel | None,
    closure_model: PipelineModel | None,
) -> DataFrame:
    """Predict one offer per applicant using only projections. Any amount or outcome in the input is ignored."""
    amount_predictions = score_rows(
        amount_model, applicants.select("credit_id", *CLIENT_FEATURES)
    )
    offers = amount_predictions.drop("scored").withColumnRenamed(
        "prediction", "credit_amount"
    )
    return score_rows(closure_model, offers, probability=True).select(
        "credit_id",
        "scored",
        col("credit_amount").alias("offered_amount"),
        col("probability").alias("repay_probability"),
    )


@overwrites("result_path")
def publish_offers(
    spark: SparkSession,
    applicants_path: str,
    amount_model_path: str,
    closure_model_path: str,
    result_path: str,
) -> DataFrame:
    """Score applicants with the saved amount and repayment models, and overwrite any existing offers."""
    applicants = read_parquet(spark, applicants_path, ["credit_id", *CLIENT_FEATURES])
    return write_parquet(
        predict_offers(
            applicants, load_model(amount_model_path), load_model(closure_model_path)
        ),
        result_path,
    )
