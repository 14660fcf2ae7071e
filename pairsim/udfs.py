"""Shipping Python helpers to executors.

Modules whose functions run inside Spark tasks (pandas UDFs, grouped-map
functions) are registered here so that their functions are serialised by
value with each task. Executors then need only PySpark, pandas and NumPy, not
an installed copy of this package.
"""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle


def ship_with_tasks(module: ModuleType) -> None:
    cloudpickle.register_pickle_by_value(module)
