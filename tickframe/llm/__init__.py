"""Operators that prepare text collections for language-model training.

Each module holds one operator; :mod:`tickframe.llm.jobs` applies them to a
folder of tables.  Functions that run inside Spark's Python workers are
serialized by value, so executors need only numpy, pandas and pyarrow (and
``tokenizers`` and ``xxhash`` where a module imports them).
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules["tickframe"])
