"""Catalog of named queries available from the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.plans import (
    clustering,
    dashboard,
    fleets,
    ingest,
    maintenance,
    quality,
    safety,
    usage,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        ingest,
        quality,
        usage,
        safety,
        dashboard,
        fleets,
        clustering,
        maintenance,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
