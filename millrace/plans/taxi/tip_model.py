"""Regression model for card tips.

Meter faults produce extreme outliers. A regression tree uses only the order of fares and distances and predicts means
of observed tips, so such outliers cannot skew it or make a prediction overflow, regardless of currency.
"""

import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, when

from millrace.functions.dates import start_of_day
from millrace.ml.evaluation import regression_metrics
from millrace.ml.scoring import save_model
from millrace.operators.splits import DEFAULT_SEED
from millrace.plans.taxi import records
from millrace.sources.files import overwrites
from millrace.sources.workspace import stage_as_parquet

log = logging.getLogger(__name__)

LAST_QUARTER_START = date(records.REPORT_YEAR, 10, 1)

TREE_PARAMS = {
    "maxDepth": 6,
    "maxBins": 128,
    "minInstancesPerNode": 20,
    "seed": DEFAULT_SEED,
}

# Tips above this multiple of the 99th percentile are down-weighted: the larger the tip, the lower its weight.
OUTLIER_FACTOR = 10


def get_card_trips(lines: DataFrame, year: int) -> DataFrame:
    """Return the valid trips paid by card that have a non-null distance and fare."""
    trips = records.filter_valid_trips(records.parse_records(lines, year)).filter(
        records.is_card_payment()
    )
    return trips.select(
        "line_id", "pickup_at", "trip_distance", "fare_amount", "tip_amount"
    ).dropna()


def learn_tips(trips: DataFrame) -> PipelineModel:
    """Fit a regression tree that predicts ``tip_amount`` from distance, fare and pickup hour."""
    abs_tip = F.abs("tip_amount")
    (p99,) = trips.filter(abs_tip > 0).agg(percentile_approx(abs_tip, 0.99)).first()
    outlier_threshold = lit(p99).cast("double") * OUTLIER_FACTOR
    stages = [
        SQLTransformer(statement="SELECT *, hour(pickup_at) AS hour FROM __THIS__"),
        VectorAssembler(
            inputCols=["trip_distance", "fare_amount", "hour"], outputCol="features"
        ),
        DecisionTreeRegressor(labelCol="tip_amount", weightCol="weight", **TREE_PARAMS),
    ]
    weight = when(
        abs_tip > outlier_threshold, (outlier_threshold / abs_tip) ** 2
    ).otherwise(1.0)
    return Pipeline(stages=stages).fit(trips.withColumn("weight", weight))


@overwrites("model_path")
def fit_tip_model(
    spark: SparkSession,
    lines_path: str,
    model_path: str,
    cutoff: date = LAST_QUARTER_START,
    csv_files: bool = False,
) -> DataFrame:
    """Train on the year's card trips before ``cutoff``, save the model, and predict tips for the remaining trips."""
    trips = stage_as_parquet(
        get_card_trips(records.read_lines(spark, lines_path, csv_files), cutoff.year),
        "card_trips",
    )
    is_before_cutoff = col("pickup_at") < start_of_day(cutoff)
    train = trips.filter(is_before_cutoff)
    test = trips.filter(~is_before_cutoff)
    if train.isEmpty():
        log.warning("No card trips before %s to learn from", cutoff)
        predictions = test.withColumn("prediction", lit(None).cast("double"))
    else:
        model = learn_tips(train)
        save_model(model, model_path)
        predictions = model.transform(test)
        log.info(
            "Tip model RMSE from %s on: %s",
            cutoff,
            regression_metrics(predictions, "tip_amount").first().rmse,
        )
    return predictions.select("line_id", "tip_amount", "prediction")
