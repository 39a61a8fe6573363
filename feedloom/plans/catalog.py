"""Registry of named queries: public functions whose first parameters are ``spark`` and ``data_dir``.

``data_dir`` is the directory containing the standard tables; any further parameters have defaults.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

SUBJECTS = ("feeds", "sensors", "market", "prices", "topics", "delimited", "live")


def _discover_queries(subpackage: str) -> Iterator[Query]:
    package = import_module(f"feedloom.{subpackage}")
    for module_info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
        for name, member in vars(import_module(module_info.name)).items():
            is_local_function = (
                inspect.isfunction(member) and member.__module__ == module_info.name
            )
            if is_local_function and not name.startswith("_"):
                if list(inspect.signature(member).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    yield member


QUERIES = {
    query.__name__: query
    for subject in SUBJECTS
    for query in _discover_queries(subject)
}
