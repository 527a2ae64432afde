"""Registry of the predefined queries from all packages, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortmill.analysis import queries as analysis
from cohortmill.plans import queries as plans
from cohortmill.publishing import queries as publishing
from cohortmill.staging import queries as staging
from cohortmill.streaming import queries as streaming
from cohortmill.validation import queries as validation

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (staging, validation, publishing, plans, streaming, analysis)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def describe_queries() -> str:
    """Return one line per query with its name and the first line of its docstring."""
    width = max(map(len, QUERIES))
    return "\n".join(
        f"{name:{width}}  {query.__doc__.splitlines()[0]}"
        for name, query in QUERIES.items()
    )
