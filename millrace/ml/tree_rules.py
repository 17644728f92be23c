"""Export a decision tree's leaves as SQL rules."""

import re
from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel

from millrace.functions.logic import sql_text
from millrace.ml.scoring import model_features, model_vocabulary

_BRANCH = re.compile(r"( +)(?:If|Else) \(feature (\d+) (<=|>) ([^)]*)\)")
_LEAF = re.compile(r" +Predict: ")


def leaf_rules(model: PipelineModel) -> list[str]:
    """Return one SQL predicate on the raw columns for each leaf of a decision tree pipeline, from left to right.

    Any row that the model can score matches exactly one predicate.
    """
    features = model_features(model)
    vocabulary = model_vocabulary(model)
    rules, path = [], {}
    for line in model.stages[-1].toDebugString.splitlines():
        if branch := _BRANCH.match(line):
            indent, feature, operator, threshold = branch.groups()
            path = {
                depth: split for depth, split in path.items() if depth < len(indent)
            }
            path[len(indent)] = (features[int(feature)], operator, threshold)
        elif _LEAF.match(line):
            rules.append(_path_condition(list(path.values()), vocabulary))
    return rules


def _path_condition(
    splits: Sequence[tuple[str, str, str]], vocabulary: Mapping[str, list[str]]
) -> str:
    """Combine the split conditions on a root-to-leaf path with AND; a deeper split replaces the one it narrows."""
    allowed, conditions = dict(vocabulary), {}
    for column, operator, threshold in splits:
        if column in vocabulary:
            ranked = enumerate(vocabulary[column])
            matching_labels = {
                label
                for rank, label in ranked
                if (rank <= float(threshold)) == (operator == "<=")
            }
            allowed[column] = [
                label for label in allowed[column] if label in matching_labels
            ]
            conditions[column, "in"] = (
                f"{column} IN ({', '.join(map(sql_text, allowed[column]))})"
            )
        else:
            # Thresholds are midpoints between observed values, so their trailing digits are floating-point noise.
            conditions[column, operator] = (
                f"{column} {operator} {float(threshold):.14g}"
            )
    return " AND ".join(conditions.values()) or "true"
