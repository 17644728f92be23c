from random import Random

import numpy as np
import pytest

from millrace.llm.recompression import interior_symbols, window_anchors
from millrace.llm.substring_dedup import dedup_substrings
from millrace.llm.words import combine_hashes
from tests.llm.samples import (
    make_edge_case_rows,
    create_documents_df,
    apply_random_edits,
    sort_rows,
    generate_words,
)
from tests.support import collect_dicts, collect_sorted_tuples


def brute_force_substring_dedup(rows, window):
    seen, results = set(), {}
    for doc_id, text in sort_rows(set(rows)):
        words, removed_indices = [
            word.decode() for word in (text or "").encode().split()
        ], set()
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed_indices.update(range(start, start + window))
            seen.add(ngram)
        deduped_text = " ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        results[doc_id, text] = (doc_id, deduped_text, len(words), len(removed_indices))
    return sort_rows(results[row] for row in rows)


def generate_repetitive_text(rng, length, alphabet_size):
    """Generate random token IDs mixed with runs, periodic sequences and copies of earlier spans."""
    tokens = [0]
    while len(tokens) < length:
        start = rng.randrange(len(tokens))
        tokens += tokens[start : start + rng.choice([1, 2, 3, 7, 45])] * rng.choice(
            [1, 1, 2, 9]
        )
        tokens += [rng.randrange(alphabet_size) for _ in range(rng.randrange(30))]
    return tokens


@pytest.mark.parametrize("alphabet", [1, 2, 3, 1000])
@pytest.mark.parametrize("window", [1, 5, 20, 50])
def test_equal_windows_have_same_anchor_and_offset(alphabet, window):
    tokens = generate_repetitive_text(Random(alphabet), 30_000, alphabet)
    word_hashes = combine_hashes(np.array(tokens, np.uint64), 1)
    anchor_ids, occurrences = window_anchors(word_hashes, window)
    offsets = interior_symbols(word_hashes, window).start[occurrences] - np.arange(
        len(anchor_ids)
    )
    assert (
        len(anchor_ids) == len(tokens) - window + 1
        and 0 <= offsets.min()
        and offsets.max() < window
    )
    anchors = {}
    for start, anchor in enumerate(zip(anchor_ids.tolist(), offsets.tolist())):
        assert (
            anchors.setdefault(tuple(tokens[start : start + window]), anchor) == anchor
        )


def test_anchors_are_sparse_and_span_multiple_words():
    word_hashes = combine_hashes(np.arange(20_000, dtype=np.uint64), 1)
    symbols, (_, occurrences) = interior_symbols(word_hashes, 20), window_anchors(
        word_hashes, 20
    )
    assert len(set(occurrences)) < len(word_hashes) / 4
    assert (symbols.end - symbols.start)[occurrences].mean() > 4


def test_keeps_first_occurrence_and_reports_removed_spans(spark):
    docs_df = create_documents_df(
        spark,
        [(2, "x a b c y a b\tc\nd"), (1, "a b c d"), (3, "A b c"), (4, "z z z z z")],
    )
    result = sorted(
        collect_dicts(dedup_substrings(docs_df, window=3)),
        key=lambda row: row["doc_id"],
    )
    spans = [
        [(span["start"], span["end"]) for span in row["removed_spans"]]
        for row in result
    ]
    assert [row["text"] for row in result] == ["a b c d", "x y", "A b c", "z"]
    assert spans == [[], [(1, 4), (5, 9)], [], [(1, 5)]]


@pytest.mark.usefixtures("either_join")
def test_matches_brute_force_on_repetitive_and_edge_case_texts(spark):
    rng = Random(5)
    passage = generate_words(rng, 120)
    texts = [
        generate_words(rng, 9) + apply_random_edits(rng, passage, edits % 4)
        for edits in range(30)
    ]
    texts += [
        [f"w{token}" for token in generate_repetitive_text(rng, 600, alphabet_size)]
        for alphabet_size in (1, 2, 2, 3, 50)
    ]
    texts += [passage[:19], passage[:20], passage, passage]
    rows = make_edge_case_rows() + [
        (doc_id, " ".join(words)) for doc_id, words in enumerate(texts)
    ]
    rows.append((99, "another beginning " + rows[3][1]))
    result_df = dedup_substrings(create_documents_df(spark, rows), window=20)
    assert collect_sorted_tuples(
        result_df, "doc_id", "text", "n_words", "n_removed"
    ) == brute_force_substring_dedup(rows, 20)
