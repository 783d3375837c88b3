"""Ship the code of grouped pandas functions with the tasks that run them.

Python workers may not have this package installed. Modules registered
here are serialised by value, so a task carries the functions it calls.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Serialise the functions of ``module_name`` by value."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
