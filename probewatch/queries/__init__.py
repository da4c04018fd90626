"""Ready-to-run jobs over a data folder. Each takes `(spark, data_dir)` and returns a DataFrame.

Jobs that write output use a scratch folder that exists for the lifetime of the application. To
keep the output, call the underlying operator or plan with your own path.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from probewatch.queries import (
    analysis,
    faults,
    files,
    flags,
    learning,
    live,
    quality,
    stored,
)

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: function
        for module in (files, stored, flags, quality, faults, analysis, live, learning)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
