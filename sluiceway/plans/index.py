"""Registry of queries from all domains, keyed by name, for the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sluiceway.plans.billing import queries as billing
from sluiceway.plans.company import queries as company
from sluiceway.plans.finance import queries as finance
from sluiceway.plans.governance import queries as governance
from sluiceway.plans.landing import queries as landing

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (billing, finance, landing, company, governance)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
