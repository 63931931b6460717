"""Text corpus preprocessing for LLM training. The rest of the library does not import this."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
