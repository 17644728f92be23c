"""Interpretable bot models: logistic regression coefficients and decision tree rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    when,
)

from millrace.ml.training import fit_if_possible, fit_model
from millrace.ml.tree_rules import leaf_rules
from millrace.plans.bots.models import (
    BOT_TASK,
    INTERPRETABLE_TREE,
    RIDGE_LOGISTIC_REGRESSION,
)
from millrace.sources.local import local_frame


def logistic_coefficients(sessions: DataFrame) -> DataFrame:
    """Fit a ridge logistic regression on unscaled features and return its coefficients and regularised loss.

    Unless both classes are present there is no finite optimum, so the coefficients and loss are null.
    """
    usable_rows, num_classes = (
        BOT_TASK.usable(sessions)
        .agg(count("*"), count_distinct(BOT_TASK.label))
        .first()
    )
    coefficients, objective = dict.fromkeys(["intercept", *BOT_TASK.features]), None
    if num_classes == 2:
        model = fit_model(sessions, BOT_TASK, RIDGE_LOGISTIC_REGRESSION).stages[-1]
        coefficients = dict(
            zip(coefficients, [model.intercept, *model.coefficients.toArray().tolist()])
        )
        objective = model.summary.objectiveHistory[-1]
    rows = [
        {
            "term": term,
            "coefficient": coefficient,
            "usable_rows": usable_rows,
            "objective": objective,
        }
        for term, coefficient in coefficients.items()
    ]
    schema = "term string, coefficient double, usable_rows bigint, objective double"
    return local_frame(sessions.sparkSession, rows, schema)


def tree_rules(sessions: DataFrame) -> DataFrame:
    """Export a shallow decision tree as one SQL predicate per leaf, with counts of matching usable sessions and bots.

    The counts come from evaluating the exported SQL, so using a rule as a filter reproduces them.
    """
    model = fit_if_possible(sessions, BOT_TASK, INTERPRETABLE_TREE)
    rules = leaf_rules(model) if model else ["true"]
    leaf_expr = coalesce(
        *(when(expr(rule), leaf_id) for leaf_id, rule in enumerate(rules))
    )
    counts_df = (
        BOT_TASK.usable(sessions)
        .groupBy(leaf_expr)
        .agg(count("*"), count_if(col(BOT_TASK.label) == 1))
    )
    leaf_counts = dict.fromkeys(range(len(rules)), (0, 0)) | {
        leaf_id: (n, num_bots) for leaf_id, n, num_bots in counts_df.collect()
    }
    usable_rows = sum(num_sessions for num_sessions, _ in leaf_counts.values())
    rows = [
        {
            "leaf_id": leaf_id,
            "rule": rules[leaf_id],
            "usable_rows": usable_rows,
            "sessions": num_sessions,
            "bots": num_bots,
            "prediction": float(2 * num_bots > num_sessions),
        }
        for leaf_id, (num_sessions, num_bots) in leaf_counts.items()
    ]
    schema = "leaf_id int, rule string, usable_rows bigint, sessions bigint, bots bigint, prediction double"
    return local_frame(sessions.sparkSession, rows, schema)
