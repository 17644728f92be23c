"""Streaming bot detection for incoming sessions."""

from pyspark.sql import DataFrame, SparkSession

from millrace.ml.scoring import load_model, score_rows
from millrace.sources import schemas
from millrace.streaming.runtime import (
    read_parquet_stream,
    create_parquet_sink,
    run_streams,
)


def follow_sessions(
    spark: SparkSession,
    sessions_path: str,
    model_path: str,
    output_dir: str,
    files_per_batch: int | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Score incoming sessions with a saved model and append the results to the ``predictions`` directory."""
    sessions_df = read_parquet_stream(
        spark, sessions_path, schemas.SESSION_STATS, files_per_batch
    )
    predictions_df = score_rows(load_model(model_path), sessions_df).select(
        "session_id", "started_at", "scored", "prediction"
    )
    predictions_path = f"{output_dir}/predictions"
    run_streams(
        output_dir,
        keep_running,
        predictions=create_parquet_sink(predictions_df, predictions_path),
    )
    return spark.read.schema(predictions_df.schema).parquet(predictions_path)
