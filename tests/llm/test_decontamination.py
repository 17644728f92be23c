from collections import Counter
from math import floor, log2
from random import Random

import numpy as np
import pytest
import xxhash

from millrace.llm.decontamination import drop_contaminated, find_contamination
from millrace.llm.simhash import BITS, Votes, block_flips
from tests.llm.samples import (
    make_edge_case_rows,
    create_documents_df,
    apply_random_edits,
    sort_rows,
    generate_words,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan, collect_sorted_tuples


def create_benchmark_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "item_id long, text string", *rows)
    )


def shingles(words):
    """Hash each word trigram as Spark hashes multiple columns, using each hash as the seed for the next."""
    hashes = []
    for start in range(len(words) - 2):
        seed = 42
        for word in words[start : start + 3]:
            seed = xxhash.xxh64_intdigest(word.encode(), seed)
        hashes.append(seed)
    return hashes


def brute_force_contamination(docs, items, threshold, radius):
    """Yield the best match per document and item by fingerprinting every item-sized window (or the whole document if shorter)."""
    item_frequency = Counter(
        shingle for words in items for shingle in set(shingles(words))
    )

    def idf_weight(shingle):
        return floor(log2(len(items) / max(item_frequency[shingle], 1))) + 1

    def compute_votes(hashes):
        features = [
            xxhash.xxh64_intdigest(
                (shingle & ~15 | idf_weight(shingle)).to_bytes(8, "little"), 42
            )
            for shingle in hashes
        ]
        bits = np.array(
            [[feature >> bit & 1 for bit in range(64)] for feature in features]
        )
        return (2 * bits - 1) * np.array([*map(idf_weight, hashes)])[:, None]

    for doc_id, words in enumerate(docs):
        doc_shingles = shingles(words)
        doc_votes = compute_votes(shingles(words))
        for item_id, item_shingles in enumerate(map(shingles, items)):
            item_bits = compute_votes(item_shingles).sum(axis=0) > 0
            matches = []
            for start in range(max(len(doc_shingles) - len(item_shingles), 0) + 1):
                hamming = int(
                    (
                        (doc_votes[start : start + len(item_shingles)].sum(axis=0) > 0)
                        != item_bits
                    ).sum()
                )
                window_counts, item_counts = Counter(
                    doc_shingles[start : start + len(item_shingles)]
                ), Counter(item_shingles)
                intersection, union = (
                    sum(map(idf_weight, bag.elements()))
                    for bag in (
                        window_counts & item_counts,
                        window_counts | item_counts,
                    )
                )
                if hamming <= radius and intersection / union >= threshold:
                    matches.append(
                        (
                            doc_id,
                            item_id,
                            start,
                            window_counts.total() + 2,
                            hamming,
                            intersection / union,
                        )
                    )
            if matches:
                yield max(matches, key=lambda match: (match[-1], -match[2]))


@pytest.mark.parametrize(("radius", "blocks"), [(0, 2), (3, 4), (7, 4), (15, 8)])
def test_fingerprints_within_radius_collide_in_at_least_one_block(radius, blocks):
    rng = Random(radius)
    flips = set(block_flips(radius, blocks))
    width = 64 // blocks
    evenly_spread_bits = [i % blocks * width + i // blocks for i in range(radius)]
    for bits in [
        evenly_spread_bits,
        *(rng.sample(range(64), radius) for _ in range(2000)),
    ]:
        diff_mask = sum(1 << bit for bit in bits)
        assert any(
            diff_mask >> width * block & (2**width - 1) in flips
            for block in range(blocks)
        )


def test_fingerprint_is_independent_of_vote_packing(spark):
    # The second group repeats a single feature up to the capacity of the narrowest lanes.
    features_df = spark.range(2 * 4681).selectExpr(
        "id % 2 AS part", "xxhash64(if(part = 0, id, 0)) & -16 | 7 AS feature"
    )
    fingerprints = []
    for votes in map(Votes, [4681 * 7, 2**15, 2**31]):
        summed_df = features_df.groupBy("part").agg(
            votes.sum_of("feature").alias("votes")
        )
        fingerprints.append(
            collect_sorted_tuples(
                summed_df.select(
                    "part", votes.fingerprint("4681 * 7", "votes").alias("bits")
                )
            )
        )
    assert fingerprints[0] == fingerprints[1] == fingerprints[2]


@pytest.mark.parametrize(
    ("threshold", "radius", "blocks"), [(0.6, 15, 8), (0.3, 11, 4)]
)
def test_simhash_search_matches_brute_force(spark, threshold, radius, blocks):
    rng = Random(radius)
    template = generate_words(rng, 8)
    items = [
        template * (i % 2) + generate_words(rng, rng.randrange(8, 50)) for i in range(9)
    ]
    items.append(["la", "di"] * 9 + generate_words(rng, 4))
    docs = [
        generate_words(rng, rng.choice([0, 30, 130]))
        + apply_random_edits(rng, items[i % 10], i // 10)
        + generate_words(rng, 5)
        for i in range(50)
    ] + [items[0], items[1] + items[2], template + generate_words(rng, 60)]
    matches_df = find_contamination(
        create_documents_df(spark, enumerate(map(" ".join, docs))),
        create_benchmark_df(spark, enumerate(map(" ".join, items))),
        threshold=threshold,
        radius=radius,
        blocks=blocks,
    )
    expected = sorted(brute_force_contamination(docs, items, threshold, radius))
    assert collect_sorted_tuples(matches_df) == expected
    assert {match[:2] for match in expected} >= {(i, i) for i in range(10)} | {
        (51, 1),
        (51, 2),
    }
    assert sum(match[-1] < 1 for match in expected) > 10 and expected[-1][0] == 51


@pytest.mark.usefixtures("either_join")
def test_finds_all_similar_windows_regardless_of_hamming_distance(spark):
    # The items and their corrupted copies are synthetic.
    rng = Random(3)
    template = generate_words(rng, 8)
    items = [
        template * (i % 2) + generate_words(rng, rng.randrange(12, 30))
        for i in range(7)
    ]
    items.append(["la", "di"] * 9 + generate_words(rng, 4))
    docs = [
        generate_words(rng, rng.randrange(40))
        + apply_random_edits(rng, items[i % 8], 1 + i % 3)
        + generate_words(rng, 5)
        for i in range(160)
    ]
    expected = sorted(brute_force_contamination(docs, items, 0.6, radius=BITS))
    assert sum(match[4] > 15 for match in expected) > 5
    input_dfs = create_documents_df(
        spark, enumerate(map(" ".join, docs))
    ), create_benchmark_df(spark, enumerate(map(" ".join, items)))
    assert collect_sorted_tuples(find_contamination(*input_dfs)) == expected
    clean_ids = sorted(
        {(doc_id,) for doc_id in range(len(docs))} - {match[:1] for match in expected}
    )
    assert (
        clean_ids
        and collect_sorted_tuples(drop_contaminated(*input_dfs), "doc_id") == clean_ids
    )


@pytest.mark.parametrize("radius", [None, 15])
def test_compares_whole_document_when_shorter_than_item(spark, radius):
    # The items and their truncated copies are synthetic.
    rng = Random(5)
    long_item = generate_words(rng, 40)
    short_item = generate_words(rng, 20)
    docs = [
        long_item[:-1],
        long_item[3:],
        long_item[:25],
        long_item[:24],
        short_item[1:-1],
        generate_words(rng, 38) + long_item[:26],
    ]
    matches_df = find_contamination(
        create_documents_df(spark, enumerate(map(" ".join, docs))),
        create_benchmark_df(spark, enumerate(map(" ".join, [long_item, short_item]))),
        radius=radius,
    )
    similar_windows = [
        match[:4]
        for match in brute_force_contamination(docs, [long_item, short_item], 0.6, BITS)
    ]
    assert similar_windows == [
        (0, 0, 0, 39),
        (1, 0, 0, 37),
        (2, 0, 0, 25),
        (4, 1, 0, 18),
    ]
    assert collect_sorted_tuples(matches_df) == sorted(
        brute_force_contamination(docs, [long_item, short_item], 0.6, radius or BITS)
    )


def test_finds_question_without_its_long_template(spark):
    # The template and the questions are synthetic.
    rng = Random(6)
    template = generate_words(rng, 30)
    questions = [generate_words(rng, 12) for _ in range(64)]
    benchmark_df = create_benchmark_df(
        spark, enumerate(" ".join(template + question) for question in questions)
    )
    docs_df = create_documents_df(
        spark, [(1, " ".join(questions[9])), (2, " ".join(template))]
    )
    assert collect_sorted_tuples(
        find_contamination(docs_df, benchmark_df),
        "doc_id",
        "item_id",
        "n_words",
        "similarity",
    ) == [(1, 9, 12, 70 / 112)]
    assert collect_sorted_tuples(
        drop_contaminated(docs_df, benchmark_df), "doc_id"
    ) == [(2,)]


@pytest.mark.usefixtures("either_join")
def test_handles_edge_case_documents_and_items(spark):
    rows = make_edge_case_rows()
    suffix = ", ".join(rows[3][1].split()[-12:]).upper()
    benchmark_df = create_benchmark_df(
        spark,
        [
            (1, suffix),
            (1, suffix),
            (None, rows[4][1]),
            (2, None),
            (3, ""),
            (4, "aus 東京"),
        ],
    )
    docs_df = create_documents_df(spark, rows)
    assert collect_sorted_tuples(
        find_contamination(docs_df, benchmark_df),
        "doc_id",
        "item_id",
        "start_word",
        "similarity",
    ) == [
        (None, None, 0, 1.0),
        (-3, 1, 79_988, 1.0),
        (-2, None, 0, 1.0),
        (2**63 - 1, None, 3, 1.0),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == sort_rows(
        rows[i] for i in (0, 1, 2, 6, 8)
    )


def test_finds_very_long_and_short_items_in_same_document(spark):
    words = generate_words(Random(1), 9000)
    benchmark_df = create_benchmark_df(
        spark, [(1, " ".join(words[5:8505])), (2, " ".join(words[-9:]))]
    )
    matches_df = find_contamination(
        create_documents_df(spark, [(1, " ".join(words))]), benchmark_df
    )
    assert collect_sorted_tuples(matches_df) == [
        (1, 1, 5, 8500, 0, 1.0),
        (1, 2, 8991, 9, 0, 1.0),
    ]


def test_empty_benchmark_has_no_matches_and_plan_avoids_udfs_and_cross_joins(spark):
    matches_df = find_contamination(
        create_documents_df(spark, [(1, "some words of a text")]),
        create_benchmark_df(spark, []),
    )
    assert not any(
        node in get_physical_plan(matches_df)
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
    assert matches_df.isEmpty()
