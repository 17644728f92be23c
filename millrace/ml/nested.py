"""Staged predictions for boosted models: the first N trees are equivalent to a model trained for N iterations."""

from collections.abc import Mapping

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit


def with_staged_predictions(
    model: GBTClassificationModel,
    features_df: DataFrame,
    tree_counts: Mapping[str, int],
) -> DataFrame:
    """Add a column for each ``name: N`` in ``tree_counts``, holding the class predicted by the first N trees."""
    df = features_df.withColumn("_margin_0", lit(0.0))
    for count, tree, weight in zip(
        range(1, max(tree_counts.values()) + 1), model.trees, model.treeWeights
    ):
        margin = f"_margin_{count - 1} + {weight!r}D * _tree_{count} AS _margin_{count}"
        df = (
            tree.setPredictionCol(f"_tree_{count}")
            .transform(df)
            .selectExpr("*", margin)
        )
    predictions = [
        expr(f"double(_margin_{count} > 0)").alias(name)
        for name, count in tree_counts.items()
    ]
    return df.select(*features_df.columns, *predictions)
