"""Farelake: a Bronze, Silver and Gold lakehouse for taxi trip records, built on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so executors do not need
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
