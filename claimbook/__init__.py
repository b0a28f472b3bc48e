"""Spark jobs that turn snapshots of a mining cadastre into clean tables for charts and maps."""

import sys

from pyspark import cloudpickle

# Pickle the Arrow UDF helpers by value so they are serialized with each task. Executors then need
# NumPy and PyArrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
