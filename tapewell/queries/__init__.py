"""Named queries: functions that take a SparkSession and a data directory and return a DataFrame.

The data directory holds tapes and decoded tables as `<name>.parquet`; a tape may also be a flat file, or a
directory of flat files, named `<name>.ebc`. Queries that need no tape can also read the store written by a
refresh. The data directory is never modified: queries that write use `output_dir`, or fall back to scratch
space that lasts for the lifetime of the application.

`sql/` contains equivalent DuckDB SQL that the tests use as a reference implementation.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tapewell.queries import (
    charts,
    deliveries,
    loads,
    profiles,
    refreshes,
    reports,
    streams,
    tables,
    tapes,
    validation,
    views,
)

MODULES = (
    refreshes,
    loads,
    tables,
    views,
    tapes,
    deliveries,
    validation,
    profiles,
    charts,
    reports,
    streams,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
