"""Departure delay classifier using features known before departure: hour, weekday, carrier and origin."""

import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hour, lit

from millrace.functions.dates import start_of_day
from millrace.ml.scoring import positive_probability, save_model
from millrace.plans.flights.measures import current_flights
from millrace.sources.files import overwrites
from millrace.sources.parquet import read_parquet
from millrace.sources.workspace import checkpoint, stage_as_parquet

log = logging.getLogger(__name__)

DELAY_THRESHOLD_MINUTES = 15
INPUT_COLUMNS = ("scheduled_departure", "day_of_week", "airline", "origin_airport")

# Treat null as its own category. The prefix prevents a collision with a literal 'unknown' value.
CATEGORICAL_FEATURE_EXPRS = {
    name: f"coalesce('is ' || {expression}, 'unknown')"
    for name, expression in {
        "weekday": "day_of_week",
        "carrier": "airline",
        "origin": "origin_airport",
        "hour_slot": "hour(scheduled_departure)",
    }.items()
}

# L2 penalty in units of flights. It shrinks the coefficients of rare categories and weakens with more data.
PRIOR_WEIGHT = 4.0

# Number of feature hashing buckets. Keeps the model size fixed regardless of category cardinality.
NUM_HASH_FEATURES = 2**15


def label_flights(flights: DataFrame) -> DataFrame:
    """Add the ``delayed`` label to each flight's latest version, dropping rows with a null departure time or delay."""
    latest = current_flights(flights, *INPUT_COLUMNS, "departure_delay")
    delayed = (
        (col("departure_delay") > DELAY_THRESHOLD_MINUTES).cast("int").alias("delayed")
    )
    return latest.select("flight_id", *INPUT_COLUMNS, delayed).dropna(
        subset=["scheduled_departure", "delayed"]
    )


def learn_delays(train_df: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression, or return None if the training set is empty.

    Flights with identical features and label are first aggregated into weighted rows, which preserves the likelihood.
    Solver cost then depends on the number of distinct combinations rather than the number of flights.
    """
    feature_exprs = {**CATEGORICAL_FEATURE_EXPRS, "hour": "hour(scheduled_departure)"}
    select_list = ", ".join(
        f"{expression} AS {name}" for name, expression in feature_exprs.items()
    )
    transformer = SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
    departure_hour = hour("scheduled_departure").alias("departure_hour")
    grouped = train_df.groupBy(
        departure_hour, "day_of_week", "airline", "origin_airport", "delayed"
    )
    min_departure = F.min("scheduled_departure").alias("scheduled_departure")
    weighted_df = checkpoint(
        transformer.transform(grouped.agg(min_departure, count("*").alias("flights")))
    )
    (flight_count,) = weighted_df.agg(F.sum("flights")).first()
    if not flight_count:
        return None
    reg_param = PRIOR_WEIGHT / flight_count
    stages = [
        FeatureHasher(
            inputCols=list(feature_exprs),
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
        ),
        LogisticRegression(
            labelCol="delayed",
            weightCol="flights",
            regParam=reg_param,
            standardization=False,
        ),
    ]
    return PipelineModel(
        [transformer, *Pipeline(stages=stages).fit(weighted_df).stages]
    )


@overwrites("model_path")
def fit_delay_model(
    spark: SparkSession, flights_path: str, model_path: str, cutoff: date
) -> DataFrame:
    """Train on flights scheduled before ``cutoff``, save the model, and predict delay probabilities for the rest."""
    feed = read_parquet(
        spark,
        flights_path,
        ["flight_id", *INPUT_COLUMNS, "departure_delay", "loaded_at"],
    )
    flights = stage_as_parquet(label_flights(feed), "labelled_flights")
    before_cutoff = col("scheduled_departure") < start_of_day(cutoff)
    model = learn_delays(flights.filter(before_cutoff))
    if model is None:
        log.warning("No flights before %s to learn from", cutoff)
        return flights.select(
            "flight_id", "delayed", lit(None).cast("double").alias("probability")
        )
    save_model(model, model_path)
    predictions = model.transform(flights.filter(~before_cutoff))
    return predictions.select(
        "flight_id", "delayed", positive_probability().alias("probability")
    )
