import pytest

from millrace.operators.graph import shortest_paths, page_rank
from tests.brute_force import solve_page_rank
from tests.support import create_df, collect_sorted_tuples

EDGE_SCHEMA = "source string, target string, weight bigint"


@pytest.mark.parametrize(
    "links",
    [
        [],
        ["ab1", "ba1"],
        ["ab5", "ac1", "aa2", "bc1", "ca3", "cd1", "ef1", "fg1", "ge1", "he9"],
    ],
    ids=["no edges", "one cycle", "dead ends, loops and islands"],
)
def test_page_rank_matches_reference_solution(spark, links):
    nodes = list("abcdefghi")
    edges = [(source, target, int(weight)) for source, target, weight in links]
    scores_df = page_rank(
        create_df(spark, "node string", *nodes), create_df(spark, EDGE_SCHEMA, *edges)
    )
    assert dict(collect_sorted_tuples(scores_df)) == pytest.approx(
        solve_page_rank(nodes, edges), rel=1e-8
    )


def test_page_rank_of_empty_graph_is_empty(spark):
    assert (
        collect_sorted_tuples(
            page_rank(create_df(spark, "node string"), create_df(spark, EDGE_SCHEMA))
        )
        == []
    )


@pytest.mark.parametrize("hops_per_checkpoint", [1, 3, 4])
def test_shortest_paths_follow_edge_direction_and_pick_smallest_predecessor(
    spark, monkeypatch, hops_per_checkpoint
):
    monkeypatch.setattr(
        "millrace.operators.graph.HOPS_PER_CHECKPOINT", hops_per_checkpoint
    )
    edges_df = create_df(
        spark,
        EDGE_SCHEMA,
        *((*edge, 1) for edge in ["sc", "sb", "cd", "bd", "da", "ad", "aa", "as", "xs"])
    )
    paths_df = shortest_paths(
        create_df(spark, "node string", *"abcdsx"),
        edges_df,
        create_df(spark, "node string", "s"),
    )
    expected = [
        ("a", 3, "d"),
        ("b", 1, "s"),
        ("c", 1, "s"),
        ("d", 2, "b"),
        ("s", 0, None),
        ("x", None, None),
    ]
    assert collect_sorted_tuples(paths_df) == expected
