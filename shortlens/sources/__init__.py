"""Readers and writers for landed files, Parquet and CSV tables, and SQL databases."""

import sys

from pyspark import cloudpickle

# This package's file helpers run inside tasks. Pickle them by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
