"""Distribute the library's Python helpers to the executors."""

import sys

from pyspark import cloudpickle


def pickle_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
