"""Tests for the quality and toxicity classifiers. All labelled texts, including insults, are synthetic."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from millrace.llm import toxicity
from millrace.llm.factorization import FactorizationMachine, SparseRows
from millrace.llm.learning import training_sample
from millrace.llm.quality import fit_quality, score_quality
from millrace.llm.recurrent import AttentiveGru
from millrace.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.samples import (
    make_edge_case_rows,
    create_documents_df,
    sort_rows,
    generate_words,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_tuples

INSULTS = ["blockhead", "nincompoop", "dunderhead"]


def labels(spark, rows):
    return with_conflicting_columns(create_df(spark, "doc_id long, verdict int", *rows))


@pytest.fixture(scope="module")
def insult_model(spark):
    rng, texts = Random(1), []
    for doc_id in range(300):
        words = generate_words(rng, rng.randrange(200), vocabulary=300)
        if doc_id % 4 == 0:
            words.insert(rng.randrange(len(words) + 1), rng.choice(INSULTS))
        texts.append(" ".join(words))
    labels_df = labels(spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)])
    return fit_toxicity(
        create_documents_df(spark, enumerate(texts)), labels_df, "verdict"
    )


def test_training_sample_respects_limits_regardless_of_partitioning(spark):
    docs_df = create_documents_df(
        spark, [(doc_id, f"{doc_id:010d}") for doc_id in range(200)]
    )
    labels_df = labels(spark, [(doc_id, int(doc_id < 30)) for doc_id in range(200)])
    row_limited = training_sample(
        docs_df, labels_df, "verdict", max_rows=40, max_bytes=10**6
    )
    byte_limited = training_sample(
        docs_df.repartition(5), labels_df, "verdict", max_rows=40, max_bytes=155
    )
    assert np.bincount(row_limited["label"]).tolist() == [20, 20]
    assert byte_limited == row_limited[:15]


def test_training_sample_excludes_invalid_labels(spark):
    docs_df = create_documents_df(
        spark,
        [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (4, "e"), (5, None), (None, "f")],
    )
    labels_df = labels(
        spark,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 7), (5, 0), (6, 1), (None, 1)],
    )
    sample = training_sample(docs_df, labels_df, "verdict", 100, 100).sort_by("label")
    assert sample.to_pydict() == {"label": [0, 1], "text": ["", "b"]}


def test_linear_time_logits_match_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(features=12, rank=3)
    model.bias, model.weights, model.factors = (
        0.3,
        rng.normal(size=12),
        rng.normal(size=(12, 3)),
    )
    dense = rng.normal(size=(6, 12)) * (
        rng.random((6, 12)) < np.linspace(0, 1, 6)[:, None]
    )
    interaction_weights = model.factors @ model.factors.T
    pairwise_sum = sum(
        interaction_weights[i, j] * dense[:, i] * dense[:, j]
        for i, j in combinations(range(12), 2)
    )
    rows = SparseRows(6, *np.nonzero(dense), dense[dense != 0])
    assert model.logits(rows) == pytest.approx(
        0.3 + dense @ model.weights + pairwise_sum
    )


def test_quality_model_learns_word_metadata_interactions(spark):
    docs_df = create_documents_df(
        spark, [(doc_id, ("cook", "code")[doc_id % 2]) for doc_id in range(200)]
    )
    docs_df = docs_df.withColumn("site", when(col("doc_id") % 4 < 2, "kitchen"))
    expected = [int(doc_id % 4 in (0, 3)) for doc_id in range(200)]
    model = fit_quality(
        docs_df, labels(spark, enumerate(expected[:100])), "verdict", metadata=["site"]
    )
    assert [
        round(score)
        for _, score in collect_sorted_tuples(score_quality(docs_df, model))
    ] == expected


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(0)
    network = AttentiveGru(features=3, hidden=2, random=rng)
    network.parameters = {
        name: rng.normal(size=values.shape)
        for name, values in network.parameters.items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    targets = np.array([0, 1, 1, 0])
    param_grads, input_grads = network.gradients(inputs, targets)

    def compute_perturbed_loss(values, index, step):
        values[index] += step
        logits = network.logits(inputs)
        values[index] -= step
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    for values, grad in [
        (inputs, input_grads),
        *((param, param_grads[name]) for name, param in network.parameters.items()),
    ]:
        for index in np.ndindex(values.shape):
            numeric_grad = (
                compute_perturbed_loss(values, index, 1e-6)
                - compute_perturbed_loss(values, index, -1e-6)
            ) / 2e-6
            assert grad[index] == pytest.approx(numeric_grad, abs=1e-6)


def test_detects_insults_at_any_position_and_in_unseen_spellings(insult_model):
    clean_words = generate_words(
        Random(2), 3 * toxicity.WINDOW_WORDS + 5, vocabulary=300
    )
    texts = [
        " ".join([*clean_words[:pos], "Blockhead!", *clean_words[pos:]])
        for pos in range(len(clean_words) + 1)
    ]
    assert insult_model.scores(pa.array(texts)).min() >= toxicity.THRESHOLD
    texts = [
        " ".join([*clean_words, suffix]) for suffix in ("", "sunflowers", "nincompoops")
    ]
    baseline_score, benign_score, variant_score = insult_model.scores(pa.array(texts))
    assert max(baseline_score, benign_score) < 0.1 and variant_score > 2 * benign_score


def test_drop_toxic_keeps_non_toxic_edge_case_rows(spark, insult_model):
    rows = make_edge_case_rows()
    docs_df = create_documents_df(
        spark, [*rows, (-3, rows[3][1] + " dunderhead"), (None, "w1 w2 nincompoop w3")]
    )
    filtered_df = drop_toxic(docs_df, insult_model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_tuples(filtered_df, "doc_id", "text") == sort_rows(rows)


@pytest.mark.parametrize(
    ("fit", "score"), [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]
)
@pytest.mark.parametrize(
    "verdicts",
    [[], [(-5, 1)], [(-(2**63), 0), (-3, 1), (-2, 0)]],
    ids=["none", "empty", "odd"],
)
def test_scores_all_edge_case_rows_regardless_of_labels(spark, fit, score, verdicts):
    docs_df = create_documents_df(spark, make_edge_case_rows())
    scores = collect_sorted_tuples(
        score(docs_df, fit(docs_df, labels(spark, verdicts), "verdict"))
    )
    assert [doc_id for doc_id, _ in scores] == [
        doc_id for doc_id, _ in sort_rows(make_edge_case_rows())
    ]
    assert all(0 <= value <= 1 if verdicts else value == 0.5 for _, value in scores)
