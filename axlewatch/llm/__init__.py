"""Text corpus preparation for LLM training: extraction, filtering, deduplication, mixing and packing."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only its dependencies installed, not the library itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
