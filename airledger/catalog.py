"""Registry of the built-in pipelines."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from airledger.plans import (
    feed,
    learning,
    publishing,
    quality,
    raw_files,
    reports,
    spatial,
)
from airledger.streaming import live

PIPELINE_MODULES = (
    publishing,
    raw_files,
    feed,
    quality,
    reports,
    spatial,
    learning,
    live,
)


def discover_pipelines() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the pipeline modules by name. Each takes a SparkSession and a data directory."""
    return {
        name: function
        for module in PIPELINE_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
