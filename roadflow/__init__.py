"""Reports, forecasts and anomaly detection for road-sensor readings, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the package by value so its Python helpers are serialized with each task and executors do
# not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
