from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from millrace.llm import tree_search
from millrace.llm.components import connected_components
from millrace.llm.count_tree import CountTree, count_vectors, is_similar
from millrace.llm.jaccard_join import drop_near_duplicates, find_similarity_clusters
from tests.llm.samples import (
    make_edge_case_rows,
    create_documents_df,
    apply_random_edits,
    sort_rows,
    generate_words,
)
from tests.support import create_df, collect_sorted_tuples


def brute_force_jaccard_join(rows, width, threshold):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
            if words
        }

    shingle_sets = [get_shingles(text) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    eligible_indices = [
        i
        for i, (doc_id, _) in enumerate(rows)
        if doc_id is not None and shingle_sets[i]
    ]
    for left, right in combinations(eligible_indices, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap >= threshold * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = clusters[left] | clusters[right]
            for member in merged:
                clusters[member] = merged
    component_ids = [min(rows[member][0] for member in members) for members in clusters]
    return sort_rows(
        (doc_id, len(shingles), component_id)
        for (doc_id, _), shingles, component_id in zip(
            rows, shingle_sets, component_ids
        )
    )


def generate_near_duplicate_texts(rng):
    """Generate star- and chain-shaped near-duplicate clusters around the threshold, plus combinations of shared passages."""
    texts = []
    for size in (40, 25, 3, 2, 2):
        original = generate_words(rng, rng.randrange(40, 120))
        texts += [
            apply_random_edits(rng, original, rng.randrange(5), vocabulary=3)
            for _ in range(size)
        ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    passages = [generate_words(rng, rng.randrange(3, 40)) for _ in range(7)]
    texts += [sum(rng.sample(passages, rng.randrange(1, 6)), []) for _ in range(70)]
    texts += [generate_words(rng, rng.randrange(1, 8), vocabulary=2) for _ in range(30)]
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


def test_tree_search_returns_exactly_the_points_whose_bound_meets_threshold():
    rng = np.random.default_rng(1)
    threshold = Fraction(7, 10)
    points = count_vectors(
        [np.unique(rng.integers(60, size=rng.integers(1, 50))) for _ in range(300)], 16
    )
    bounds = np.minimum(points[:, None], points[:200]).sum(axis=2)
    sizes = points.sum(axis=1)
    expected = np.argwhere(is_similar(bounds, sizes[:, None] + sizes[:200], threshold))
    assert sorted(zip(*CountTree(points[:200]).search(points, threshold))) == list(
        map(tuple, expected)
    )


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = Random(2).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(200, 230)),
        (500, 500),
        (300, 200),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in [*range(201, 230), 300]
    ]
    assert (
        collect_sorted_tuples(
            connected_components(create_df(spark, "one long, other long", *edges))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("width", "percent", "tree_sets"),
    [(4, 85, 128), (4, 85, 3), (5, 80, 1), (2, 50, 5)],
)
def test_clusters_match_brute_force(spark, width, percent, tree_sets):
    rows = generate_near_duplicate_texts(Random(tree_sets))
    clusters_df = find_similarity_clusters(
        create_documents_df(spark, rows), width, percent / 100, tree_sets
    )
    assert collect_sorted_tuples(clusters_df) == brute_force_jaccard_join(
        rows, width, Fraction(percent, 100)
    )


@pytest.mark.usefixtures("either_join")
def test_handles_edge_case_rows_and_pairs_exactly_at_threshold(spark):
    words = [f"Word{i}" for i in range(23)]
    rows = [
        (1, " ".join(words)),
        (2, "\n".join(words[:20]).upper()),
        (3, " ".join(words[4:])),
    ]
    rows += [(4, "É b"), (5, "é B"), *make_edge_case_rows()]
    rows.append((6, rows[8][1] + " and a new ending"))
    result = collect_sorted_tuples(
        find_similarity_clusters(create_documents_df(spark, rows), 4, 0.85)
    )
    assert {(2, 17, 1), (3, 16, 3), (5, 1, 5)} <= set(result)
    assert result == brute_force_jaccard_join(rows, 4, Fraction(85, 100))


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rows = make_edge_case_rows()
    docs_df = create_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == sort_rows(
        rows[:4] + rows[5:-1]
    )


def test_large_cluster_needs_few_searches_per_member(spark, monkeypatch):
    base_words = generate_words(Random(4), 150)
    search_counts = []
    original_search = tree_search._search

    def search_spy(members_df, *args):
        search_counts.append(members_df.count())
        return original_search(members_df, *args)

    monkeypatch.setattr(tree_search, "_search", search_spy)
    rows = [
        (doc_id, " ".join([*base_words, f"signed{doc_id}"])) for doc_id in range(600)
    ]
    assert set(
        collect_sorted_tuples(
            find_similarity_clusters(create_documents_df(spark, rows), tree_sets=8),
            "component_id",
        )
    ) == {(0,)}
    assert sum(search_counts) <= 2 * len(rows)
