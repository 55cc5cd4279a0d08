"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.queries import classifier, forms, ledger, mail, reports, streams
from ledgerspark.queries.common import Data

QUERIES: dict[str, Callable[[SparkSession, Data], DataFrame]] = {
    name: function
    for module in (mail, forms, ledger, classifier, reports, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
