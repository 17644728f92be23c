"""Credit jobs that run on a data directory containing ``credit_records``."""

from pyspark.sql import DataFrame, SparkSession

from millrace.errors import NothingToLearnError
from millrace.ml.scoring import load_model
from millrace.plans.credit import logged_search, models, offers
from millrace.sources.parquet import read_datasets, read_table, write_parquet
from millrace.sources.workspace import run_folder

TABLE = "credit_records"


def credit_closure_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the repayment model and return its test set predictions."""
    return models.fit_closure_model(
        *read_datasets(spark, data_dir, TABLE, "train", "test")
    ).predictions


def credit_amount_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the credit amount model and return its test set predictions."""
    return models.fit_amount_model(
        *read_datasets(spark, data_dir, TABLE, "train", "test")
    ).predictions


def credit_grid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repayment model's validation accuracy for each hyperparameter combination."""
    return models.compute_grid_scores(*read_datasets(spark, data_dir, TABLE, "train"))


def credit_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RMSE of the segment-mean baseline for credit amounts."""
    return models.compute_baseline_rmse(read_table(spark, data_dir, TABLE))


def credit_search_autolog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the repayment model with autologging and return the logged runs."""
    (train_df,) = read_datasets(spark, data_dir, TABLE, "train")
    return logged_search.tune_with_autologging(
        train_df, run_folder(spark, "credit_tracking")
    )


def credit_offer_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the offer amount and repayment probability for each credit outside the training set."""
    (train_df,) = read_datasets(spark, data_dir, TABLE, "train")
    applicants = read_table(spark, data_dir, TABLE).filter("dataset != 'train'")
    output_dir = run_folder(spark, "offers")
    model_paths = f"{output_dir}/amount_model", f"{output_dir}/closure_model"
    try:
        offers.train_and_save_offer_models(train_df, *model_paths)
    except NothingToLearnError:
        return offers.predict_offers(applicants, None, None)
    return write_parquet(
        offers.predict_offers(applicants, *map(load_model, model_paths)),
        f"{output_dir}/offers",
    )
