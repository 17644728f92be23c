"""Registry of named queries. Each takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.articles import queries as articles
from millrace.plans.bots import queries as bots
from millrace.plans.credit import queries as credit
from millrace.plans.features import queries as features
from millrace.plans.flights import queries as flights
from millrace.plans.flowers import queries as flowers
from millrace.plans.insurance import queries as insurance
from millrace.plans.locations import queries as locations
from millrace.plans.passengers import queries as passengers
from millrace.plans.runs import queries as runs
from millrace.plans.taxi import queries as taxi
from millrace.plans.users import queries as users
from millrace.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    flights,
    taxi,
    locations,
    articles,
    users,
    runs,
    features,
    flowers,
    bots,
    insurance,
    credit,
    passengers,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in (*_MODULES, streams)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
