"""Inference with model files trained outside Spark.

A ``.json`` file holds a decision tree and is compiled to a SQL expression. Any other file is a pickled object with a
``predict`` method, such as a scikit-learn estimator, and runs on Arrow batches. Unpickling executes code, so only
load files from a trusted source.
"""

import json
import pickle
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit, pandas_udf, struct, when

from millrace.errors import JobError
from millrace.functions.numeric import all_finite
from millrace.sources.files import StoragePath

MAX_MODEL_BYTES = 512 * 2**20


def model_file_prediction(
    spark: SparkSession, model_path: str, features: Sequence[str]
) -> Column:
    """Return the model's prediction for ``features``, passed in order; null if any feature is null or non-finite."""
    file = StoragePath(spark, model_path)
    if file.is_file() and file.size() > MAX_MODEL_BYTES:
        raise JobError(
            f"{model_path} is larger than {MAX_MODEL_BYTES} bytes; every task would have to hold it"
        )
    if str(model_path).endswith(".json"):
        return tree_prediction(json.loads(file.read_text()), features)
    return _pickled_prediction(spark, file.read_bytes(), features)


def tree_prediction(root: Mapping, features: Sequence[str]) -> Column:
    """Compile a decision tree to a column expression.

    A node is ``{"class": n}``, or ``{"feature": position, "threshold": x, "at_most": node, "above": node}``.
    """

    def compile_node(node: Mapping) -> Column:
        if "class" in node:
            return lit(float(node["class"]))
        split_condition = col(features[node["feature"]]) <= node["threshold"]
        return when(split_condition, compile_node(node["at_most"])).otherwise(
            compile_node(node["above"])
        )

    return when(all_finite(features), compile_node(root))


def _pickled_prediction(
    spark: SparkSession, pickled: bytes, features: Sequence[str]
) -> Column:
    broadcast_model = spark.sparkContext.broadcast(pickled)

    @pandas_udf("double")
    def predict(
        batches: Iterator[tuple[pd.DataFrame, pd.Series]],
    ) -> Iterator[pd.Series]:
        model = pickle.loads(broadcast_model.value)
        for inputs, valid_mask in batches:
            predictions = pd.Series(index=inputs.index, dtype="float64")
            if valid_mask.any():
                predictions[valid_mask] = model.predict(inputs[valid_mask])
            yield predictions

    return predict(struct(*features), all_finite(features))
