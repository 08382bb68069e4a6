"""Presence maps and vehicle telemetry jobs for Apache Spark."""

import sys

from pyspark import cloudpickle

# Serialize the few helpers that run in Python workers with their tasks, so the package does not
# have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
