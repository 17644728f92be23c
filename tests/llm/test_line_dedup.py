from random import Random

import pytest

from millrace.llm.line_dedup import dedup_batch, dedup_lines
from millrace.llm.line_index import LineIndex
from millrace.sources.files import StoragePath
from tests.llm.samples import make_edge_case_rows, create_documents_df, sort_rows
from tests.support import (
    Stop,
    get_physical_plan,
    count_shuffles,
    raise_on_nth_call,
    collect_sorted_tuples,
)


def brute_force_line_dedup(rows):
    def normalize(line):
        return line.encode().strip(b" \t\n\v\f\r").lower().decode()

    first_doc_by_line = {}
    for doc_id, text in sort_rows(row for row in rows if row[0] is not None):
        for line in (text or "").split("\n"):
            first_doc_by_line.setdefault(normalize(line), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        deduped_lines = [
            line
            for line in lines
            if doc_id is None
            or len(normalize(line)) < 10
            or first_doc_by_line[normalize(line)] == doc_id
        ]
        yield doc_id, "\n".join(deduped_lines), len(lines), len(lines) - len(
            deduped_lines
        )


def test_keys_ignore_ascii_case_and_padding_and_count_code_points(spark):
    rows = [
        (2, " SHARED line\r\nÉÉÉÉÉÉÉÉÉÉ\n🙂🙂🙂🙂🙂🙂🙂🙂🙂\nshared line"),
        (1, "shared line\néééééééééé\n🙂🙂🙂🙂🙂🙂🙂🙂🙂\nShared Line"),
        (3, "shared line"),
    ]
    expected = [
        (1, rows[1][1], 4, 0),
        (2, "ÉÉÉÉÉÉÉÉÉÉ\n🙂🙂🙂🙂🙂🙂🙂🙂🙂", 4, 2),
        (3, "", 1, 1),
    ]
    assert (
        collect_sorted_tuples(dedup_lines(create_documents_df(spark, rows), batches=1))
        == expected
    )


@pytest.mark.usefixtures("either_join")
def test_batched_dedup_matches_brute_force(spark):
    rng = Random(3)
    lines = [f"line number {i}" for i in range(150)] + [
        "short",
        "",
        "a very common line",
    ] * 30
    rows = make_edge_case_rows() + [
        (doc_id, "\n".join(rng.choices(lines, k=6))) for doc_id in range(80)
    ]
    rows.append((80, rows[3][1]))
    assert collect_sorted_tuples(
        dedup_lines(create_documents_df(spark, rows), batches=20)
    ) == sort_rows(brute_force_line_dedup(rows))


def test_index_persists_lines_across_jobs_and_compacts_runs(spark, tmp_path):
    for day, expected_levels in enumerate([[0], [0, 0], [1, 0], [1, 0, 0], [2, 0]]):
        index = LineIndex(spark, tmp_path / "it's an index", buckets=2)
        docs_df = create_documents_df(
            spark, [(-day, "\n".join(f"news of day {i}" for i in range(day + 1)))]
        )
        assert collect_sorted_tuples(dedup_batch(docs_df, index, f"day {day}")) == [
            (-day, f"news of day {day}", day + 1, day)
        ]
        assert index.levels == expected_levels


def test_dedup_batch_is_idempotent_after_failure_or_rerun(spark, tmp_path, monkeypatch):
    docs_df = create_documents_df(spark, [(1, "the only line"), (2, "the only line")])
    raise_on_nth_call(monkeypatch, StoragePath, "publish", 1)
    with pytest.raises(Stop):
        dedup_batch(docs_df, LineIndex(spark, tmp_path), "first")
    for _ in range(2):
        index = LineIndex(spark, tmp_path)
        assert (
            collect_sorted_tuples(dedup_batch(docs_df, index, "first"), "n_dropped"),
            index.levels,
        ) == ([(0,), (1,)], [0])


def test_index_runs_use_sort_merge_join_without_shuffle(spark, tmp_path, monkeypatch):
    plan_stats, original_write = [], LineIndex._write

    def write_spy(index, df):
        plan_stats.append(
            (count_shuffles(df), get_physical_plan(df).count(") SortMergeJoin\n"))
        )
        return original_write(index, df)

    monkeypatch.setattr(LineIndex, "_write", write_spy)
    index = LineIndex(spark, tmp_path)
    for day in range(3):
        dedup_batch(
            create_documents_df(spark, [(day, f"news of day {day}")]), index, str(day)
        )
    assert plan_stats == [(1, 0), (1, 1), (0, 1), (1, 1)]
