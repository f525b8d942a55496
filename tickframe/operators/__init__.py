"""Batch operators over ticks, change events and market tables.

Some operators run pandas code in Python workers (``mapInPandas``,
``applyInPandas``).  Their functions are serialized by value, so executors
need only pandas and numpy, not an installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules["tickframe"])
