import zlib
from collections import Counter

import pytest

import corpus_pipeline
from millrace.llm import queries
from millrace.llm.corpus import materialize
from millrace.sources.parquet import read_table
from millrace.sql_definitions import load_sql_definition
from tests.support import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    read_table_rows,
    collect_sorted_tuples,
    write_rows,
)

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}
SQL_DEFINED_QUERIES = [
    queries.deduplicated_lines,
    queries.exact_copies,
    queries.similar_documents,
    queries.deduplicated_passages,
]
SCORING_QUERIES = [queries.quality_scores, queries.toxicity_scores]
OTHER_QUERIES = [
    queries.packed_sequences,
    queries.stated_licenses,
    queries.benchmark_leaks,
    corpus_pipeline.run,
]


def write_tables(folder, **tables):
    for name, schema in SCHEMAS.items():
        write_rows(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


@pytest.mark.parametrize("query", SQL_DEFINED_QUERIES)
def test_query_matches_sql_definition(spark, medium_dir, query):
    assert_same_rows(
        query(spark, medium_dir), run_sql(medium_dir, load_sql_definition(query))
    )


@pytest.mark.parametrize("query", SQL_DEFINED_QUERIES + SCORING_QUERIES + OTHER_QUERIES)
def test_empty_tables_return_empty_result(spark, tmp_path, query):
    result_df = query(spark, write_tables(tmp_path))
    assert "doc_id" in result_df.columns and result_df.collect() == []


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [(SCORING_QUERIES[0], "quality", 0.97), (SCORING_QUERIES[1], "toxic", 0.93)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, tmp_path, medium_dir, query, label, least
):
    scores = {row["doc_id"]: row for row in collect_dicts(query(spark, medium_dir))}
    labels = read_table_rows(medium_dir, "labels")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scores.items()
    )
    held_out_rows = [row for row in labels if scores[row["doc_id"]]["held_out"]]
    assert sum(
        scores[row["doc_id"]]["predicted"] == row[label] for row in held_out_rows
    ) >= least * len(held_out_rows)

    for row in held_out_rows:
        row[label] = 1 - row[label]
    docs = [
        row | {"lang": None, "source": None}
        for row in read_table_rows(medium_dir, "documents")
    ]
    retrained_scores = dict(
        collect_sorted_tuples(
            query(spark, write_tables(tmp_path, documents=docs, labels=labels)),
            "doc_id",
            "score",
        )
    )
    assert retrained_scores == pytest.approx(
        {doc_id: row["score"] for doc_id, row in scores.items()}, abs=1e-5
    )


def test_finds_all_verbatim_benchmark_items(spark, medium_dir):
    docs = {
        row["doc_id"]: row["text"].lower()
        for row in read_table_rows(medium_dir, "documents")
    }
    items = {
        row["item_id"]: row["text"].lower()
        for row in read_table_rows(medium_dir, "benchmark")
    }
    pairs = [
        (doc_id, item_id)
        for doc_id in docs
        for item_id in items
        if items[item_id] in docs[doc_id]
    ]
    assert pairs and collect_sorted_tuples(
        queries.benchmark_leaks(spark, medium_dir), "doc_id", "item_id"
    ) == sorted(pairs)


def test_pipeline_drops_expected_documents_per_stage_and_packs_remainder(
    spark, tmp_path, medium_dir
):
    tables = {name: read_table_rows(medium_dir, name) for name in SCHEMAS}

    def generate_text(topic):
        return " ".join(f"the {topic}{i} of" for i in range(80))

    injected_docs = {
        -1: generate_text("a") + " idiot moron stupid",
        -2: generate_text("b"),
        -3: generate_text("b"),
        -4: generate_text("c") + " again",
        -5: generate_text("c"),
        -6: f"{generate_text('d')} {tables['benchmark'][0]['text']}",
        -7: generate_text("e"),
    }
    tables["documents"] += [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected_docs.items()
    ]
    data_dir = write_tables(tmp_path, **tables)

    docs_df = source_df = read_table(spark, data_dir, "documents")
    for (name, stage), dropped_id in zip(corpus_pipeline.STAGES, [-1, -3, -4, -6]):
        rows_before, docs_df = set(collect_sorted_tuples(docs_df)), materialize(
            stage(spark, docs_df, data_dir), name
        )
        assert (
            docs_df.schema == source_df.schema
            and set(collect_sorted_tuples(docs_df)) <= rows_before
        )
        assert [
            row[0]
            for row in rows_before - set(collect_sorted_tuples(docs_df))
            if row[0] in injected_docs
        ] == [dropped_id]

    sequences = collect_dicts(corpus_pipeline.run(spark, data_dir))
    token_counts = Counter()
    for sequence in sequences:
        assert sequence["ids_crc32"] == zlib.crc32(sequence["ids"])
        token_counts[sequence["doc_id"]] += sequence["length"]
    assert token_counts == {
        sequence["doc_id"]: sequence["doc_tokens"] for sequence in sequences
    }
    assert sorted(token_counts) == [
        doc_id for (doc_id,) in collect_sorted_tuples(docs_df, "doc_id")
    ]
