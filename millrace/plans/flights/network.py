"""The route graph, with nodes from the ``airports`` table and edges from non-cancelled flights between them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from millrace.operators.graph import shortest_paths, page_rank
from millrace.plans.flights.measures import ROUTE_KEY, join_airport_details
from millrace.sources.workspace import checkpoint


def build_route_edges(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Aggregate flights into one weighted edge per route, checkpointed so that flights are scanned only once."""
    route_counts = flights.filter(col("cancelled") == 0).groupBy(*ROUTE_KEY).count()
    matched_routes = join_airport_details(route_counts, airports, details={})
    return checkpoint(
        matched_routes.select(*ROUTE_KEY, "count").toDF("source", "target", "weight")
    )


def compute_hops_from_hub(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return each airport's hop count and predecessor on the shortest path from the busiest origin."""
    edges = build_route_edges(flights, airports)
    hub = _count_departures(edges).orderBy(desc("departures"), "node").limit(1)
    return shortest_paths(_build_nodes(airports), edges, hub).withColumnRenamed(
        "node", "iata_code"
    )


def compute_airport_pagerank(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return each airport's departure count and PageRank, weighting routes by flight count."""
    edges = build_route_edges(flights, airports)
    scores = page_rank(_build_nodes(airports), edges).join(
        _count_departures(edges), "node", "left"
    )
    return scores.select(col("node").alias("iata_code"), "departures", "score").fillna(
        0, ["departures"]
    )


def _build_nodes(airports: DataFrame) -> DataFrame:
    return airports.select(col("iata_code").alias("node"))


def _count_departures(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("departures")
    )
