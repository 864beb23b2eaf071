"""Text corpus preparation for language models: filtering, deduplication, redaction, mixing, formatting and packing."""

import sys

from pyspark import cloudpickle

# Serialize the array code into task closures so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
