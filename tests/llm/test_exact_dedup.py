from hashlib import sha256

import pytest

from millrace.llm.exact_dedup import find_duplicate_groups, drop_exact_duplicates
from tests.llm.samples import make_edge_case_rows, create_documents_df, sort_rows
from tests.support import create_df, collect_sorted_tuples


@pytest.mark.usefixtures("either_join")
def test_hashes_only_texts_with_matching_length_and_prefix(spark):
    rows = [
        (1, "abcd"),
        (2, "abcd"),
        (3, "abcx"),
        (4, "xbcd"),
        (5, "abcde"),
        (6, "ABCD"),
        (7, "abcd"),
    ]
    duplicate_digest, unique_digest = (
        sha256(text).hexdigest() for text in (b"abcd", b"abcx")
    )
    assert collect_sorted_tuples(
        find_duplicate_groups(create_documents_df(spark, rows), prefix_chars=2)
    ) == [
        (1, 7, 3, False, duplicate_digest),
        (2, 7, 3, False, duplicate_digest),
        (3, 3, 1, True, unique_digest),
        (4, 4, 1, True, None),
        (5, 5, 1, True, None),
        (6, 6, 1, True, None),
        (7, 7, 3, True, duplicate_digest),
    ]


@pytest.mark.usefixtures("either_join")
def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    rows += [(8, rows[3][1]), (9, rows[3][1][:-1] + "!")]
    docs_df = create_documents_df(spark, rows)
    assert collect_sorted_tuples(
        find_duplicate_groups(docs_df), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (None, None, 1, True),
        (None, None, 1, True),
        (-(2**63), -5, 2, False),
        (-5, -5, 2, True),
        (-4, -4, 1, True),
        (-3, 8, 2, False),
        (-2, -2, 1, True),
        (-2, -2, 2, False),
        (-2, -2, 2, True),
        (8, 8, 2, True),
        (9, 9, 1, True),
        (2**63 - 1, 2**63 - 1, 1, True),
    ]
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == sort_rows(
        rows[1:3] + rows[5:]
    )


def test_breaks_id_and_text_ties_using_remaining_columns(spark):
    rows = [(1, "same", "b"), (1, "same", "a"), (1, "same", "c")]
    for input_rows in (rows, rows[::-1]):
        assert collect_sorted_tuples(
            drop_exact_duplicates(
                create_df(spark, "doc_id long, text string, source string", *input_rows)
            )
        ) == [rows[1]]
