"""Lookup of the built-in queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from payrank.queries import (
    campaigns,
    encoding,
    evaluation,
    exploration,
    ingestion,
    live,
    preparation,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of the query packages, keyed by name, in pipeline order."""
    return {
        name: function
        for package in (
            ingestion,
            exploration,
            preparation,
            encoding,
            training,
            evaluation,
            campaigns,
            live,
        )
        for name, function in vars(package).items()
        if inspect.isfunction(function)
        and function.__module__ == package.__name__
        and not name.startswith("_")
    }
