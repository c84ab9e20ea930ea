"""Ingest public vaccination data and find under-covered municipalities and groups with Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few functions that run in Python workers are serialised with the task
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
