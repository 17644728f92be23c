import json

import pytest

from millrace.errors import JobError
from millrace.quality.rules import (
    LookupRule,
    RowRule,
    UniqueRule,
    count_violations,
    rules_from_json,
    with_violations,
)
from tests.support import create_df, collect_sorted_tuples

RULES = [
    RowRule("positive", "amount <= 0"),
    LookupRule("known_code", "code", "codes", "listed"),
    UniqueRule("unique_id", "id"),
]


@pytest.fixture
def rows(spark):
    return create_df(
        spark,
        "id int, amount int, code string",
        (1, 0, "x"),
        (1, 5, "a"),
        (None, None, "a"),
        (None, 5, None),
    )


@pytest.fixture
def code_lists(spark):
    return {"codes": create_df(spark, "listed string", ["a"], ["a"], [None])}


def test_returns_each_row_once_with_its_violations(rows, code_lists):
    assert collect_sorted_tuples(with_violations(rows, RULES, code_lists)) == [
        (None, None, "a", []),
        (None, 5, None, ["known_code"]),
        (1, 0, "x", ["positive", "known_code", "unique_id"]),
        (1, 5, "a", ["unique_id"]),
    ]


def test_violation_counts_match_flagged_rows(rows, code_lists):
    assert collect_sorted_tuples(
        count_violations(rows, [*RULES, RowRule("small", "amount > 5")], code_lists)
    ) == [
        ("known_code", 2, 0.5, "Failure"),
        ("positive", 1, 0.75, "Failure"),
        ("small", 0, 1.0, "Success"),
        ("unique_id", 2, 0.5, "Failure"),
    ]


def test_rejects_duplicate_rule_names(rows):
    with pytest.raises(JobError, match="share a name"):
        count_violations(rows, [RowRule("twice", "true"), UniqueRule("twice", "id")])


def test_parses_rules_from_json():
    rule_configs = [
        {"kind": kind, **vars(rule)}
        for kind, rule in zip(["row", "listed", "unique"], RULES)
    ]
    assert rules_from_json(json.dumps(rule_configs)) == RULES
    with pytest.raises(JobError, match="rules"):
        rules_from_json('[{"kind": "row", "name": "no condition"}]')
