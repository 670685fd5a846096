"""Registry of queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from moodtape.queries import (
    assets,
    intake,
    market,
    models,
    quality,
    refresh,
    sentiment,
    streams,
    watchlists,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: query
    for module in (
        refresh,
        intake,
        quality,
        watchlists,
        market,
        assets,
        sentiment,
        streams,
        models,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
