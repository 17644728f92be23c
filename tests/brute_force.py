"""Python reference implementations for verifying Spark results that cannot be expressed in SQL."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

import numpy as np

from millrace.ml.task import Task


def solve_page_rank(nodes: list, edges: Iterable[tuple], damping: float = 0.85) -> dict:
    """Compute PageRank as the random walk's stationary distribution, using a dense transition matrix."""
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(target), nodes.index(source)] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
            ),
        )
    )


def area_under_roc(labels_and_scores: Sequence[tuple[int, float]]) -> float:
    """Compute ROC AUC: the probability that a positive row scores above a negative one, with ties counting half."""
    negatives = sorted(score for label, score in labels_and_scores if not label)
    doubled_ranks = [
        bisect_left(negatives, s) + bisect_right(negatives, s)
        for label, s in labels_and_scores
        if label
    ]
    return sum(doubled_ranks) / 2 / len(doubled_ranks) / len(negatives)


def rmse(pairs: Iterable[tuple[float, float]]) -> float:
    return math.sqrt(
        np.mean([(label - prediction) ** 2 for label, prediction in pairs])
    )


def weighted_f1(outcomes: Mapping[str, int]) -> float:
    """Compute the support-weighted F1 score from binary confusion matrix counts."""
    tp, fp, fn, tn = (outcomes[name] for name in ("tp", "fp", "fn", "tn"))
    classes = [(tp, tp + fn), (tn, tn + fp)]
    return sum(
        support * 2 * hits / (2 * hits + fp + fn) for hits, support in classes if hits
    ) / (tp + fp + fn + tn)


def count_majority_baseline_errors(labels: Iterable[int]) -> int:
    """Count the errors made by always predicting the majority class."""
    counts = Counter(labels)
    return counts.total() - max(counts.values())


def order_by_frequency(values: Iterable[str]) -> list[str]:
    counts = Counter(values)
    return sorted(counts, key=lambda value: (-counts[value], value))


def has_features(row: Mapping, task: Task) -> bool:
    values = [row[name] for name in task.features]
    return None not in values and all(
        isinstance(value, str) or math.isfinite(value) for value in values
    )


def usable(
    rows: Iterable[Mapping], task: Task, dataset: str | None = None
) -> list[Mapping]:
    """Return the rows that have all features and a valid label, optionally limited to one dataset split."""

    def is_valid_label(label) -> bool:
        return (
            label in range(task.classes)
            if task.classes
            else label is not None and math.isfinite(label)
        )

    dataset_rows = (row for row in rows if dataset is None or row["dataset"] == dataset)
    return [
        row
        for row in dataset_rows
        if has_features(row, task) and is_valid_label(row[task.label])
    ]


def filter_scorable_rows(
    rows: Iterable[Mapping], task: Task, training_rows: Sequence[Mapping]
) -> list[Mapping]:
    """Return the rows that have all features and only categorical values seen in training."""
    vocab = {name: {row[name] for row in training_rows} for name in task.categories}
    return [
        row
        for row in rows
        if has_features(row, task) and all(row[name] in vocab[name] for name in vocab)
    ]
