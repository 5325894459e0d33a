"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bidweave.queries import (
    audiences,
    logs,
    match,
    models,
    playback,
    rollup,
    sketches,
    streams,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in (
            match,
            rollup,
            logs,
            playback,
            audiences,
            streams,
            sketches,
            models,
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and inspect.getmodule(query) is module
        and not name.startswith("_")
    }
