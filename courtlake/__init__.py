"""Courtlake: a bronze, silver and gold lakehouse for basketball game feeds, on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the functions that run in Python workers by value, so this package does not need to be
# installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
