"""Operators that prepare text for training language models: filtering, deduplication, formatting and packing.

Spark partitions, shuffles and aggregates; NumPy and Arrow process one batch or one bounded group inside a task.
Task code is pickled by value, so executors need those libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
