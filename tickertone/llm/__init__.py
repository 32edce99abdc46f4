"""Operators that prepare a text corpus for training language models.

Operators process each document in full, regardless of length, so a task needs up to 100 bytes of
memory per byte of its longest document. Empty input produces an empty result.

Nothing else in the library depends on this package. Its functions are pickled by value, so
executors need NumPy and PyArrow but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
