"""Training data preparation for language models: filtering, deduplication, mixing, search and formatting.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy routines by value with each task, so executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
