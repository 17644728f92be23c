"""Connected components of an edge list, using linking and shortcutting (based on Liu and Tarjan, 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from millrace.llm.corpus import materialize_lookup, materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node, given a two-column edge list of numeric ids.

    The root is the smallest node in a component, and a node's parent is its smallest neighbour. Each iteration points
    every node at its grandparent and moves all other edges to the parents of their endpoints. Long paths halve in
    length per iteration, and the edges are materialized each time.
    """
    src, dst = (pairs_df[name] for name in pairs_df.columns)
    edges_df = pairs_df.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges_df = materialize(edges_df.filter("node > root").distinct(), "links")
    while True:
        parents_df = materialize_lookup(
            edges_df.groupBy("node").agg(F.min("root").alias("parent")), "parents"
        )
        joined_df = edges_df.join(parents_df, "node").join(
            parents_df.toDF("root", "above"), "root", "left"
        )
        new_src = when(col("root") == col("parent"), col("node")).otherwise(
            col("parent")
        )
        new_dst = coalesce("above", "root")
        if not joined_df.filter("root != parent OR above IS NOT NULL").count():
            return edges_df
        relinked_df = joined_df.select(
            greatest(new_src, new_dst).alias("node"),
            least(new_src, new_dst).alias("root"),
        )
        edges_df = materialize(relinked_df.filter("node > root").distinct(), "links")
