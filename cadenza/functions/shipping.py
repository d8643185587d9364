"""Make this library's Python UDFs runnable on workers without installing it.

Python UDFs are pickled on the driver.  Functions of an importable module are
normally pickled by reference, which fails on workers that do not have the
package installed.  Modules registered here are pickled by value instead, so
their UDFs (and the helpers they call) travel with the task.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
