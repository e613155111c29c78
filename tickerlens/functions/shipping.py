"""Ship Python helper modules with the tasks that use them.

Modules holding UDF bodies are pickled by value, so executors run them
without the package being installed on every node.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
