from random import Random

import pytest

from millrace.ml.task import Task
from millrace.ml.training import build_training_set
from tests.support import create_df


@pytest.fixture(scope="package")
def task():
    return Task("id", "label", ("colour", "size"), categories=("colour",))


@pytest.fixture(scope="package")
def samples(spark):
    """Return samples labelled as green XOR size > 6, with 10% label noise and many duplicate feature values."""
    rng = Random(1)
    features = [
        (rng.choice(["red", "red", "green", "it's blue"]), float(rng.randrange(10)))
        for _ in range(600)
    ]
    labelled_rows = [
        (
            row_id,
            colour,
            size,
            int((colour == "green") ^ (size > 6) ^ (rng.random() < 0.1)),
        )
        for row_id, (colour, size) in enumerate(features)
    ]
    return create_df(
        spark, "id bigint, colour string, size double, label int", *labelled_rows
    )


@pytest.fixture(scope="package")
def data(samples, task):
    return build_training_set(samples, task)
