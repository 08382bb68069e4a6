"""Predefined reports and jobs over the tables in a data directory.

Each plan is a function of ``(spark, data_dir)`` that returns a DataFrame. Plans that write data
also take an ``output`` directory, which defaults to a new one under ``spark.checkpoint.dir``.
"""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

from zonecover.plans import (
    archive,
    coverage,
    intake,
    layers,
    requests,
    streams,
    uploads,
    vehicles,
)

_MODULES = (uploads, layers, requests, coverage, intake, archive, vehicles, streams)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans, keyed by name."""
    return {
        name: plan
        for module in _MODULES
        for name, plan in getmembers(module, isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }
