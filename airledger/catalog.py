"""Query discovery. A query is a public function that takes a SparkSession and a directory of input tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_PACKAGES = ("plans", "sources", "streaming", "reports", "models")


def all_queries() -> dict[str, Query]:
    queries = {}
    for package in (importlib.import_module(f"airledger.{name}") for name in _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    queries[name] = function
    return queries
