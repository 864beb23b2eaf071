"""Data splits, feature preparation, learners, metrics and model selection. Fitted models are Spark ML pipelines."""

import sys

from pyspark import cloudpickle

# Serialize the learners' code by value in task closures, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
