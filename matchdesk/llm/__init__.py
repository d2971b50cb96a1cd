"""Operators that prepare a text corpus for training language models.

Spark partitions, shuffles and aggregates; inside a task, NumPy and Arrow work on slices of bounded
size. Each operator selects only the columns it needs, so extra input columns never cause name
collisions. ``queries`` applies each operator to its full input table.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
