"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this package. Its functions are pickled by value, so executors
need NumPy, PyArrow and the other dependencies installed, but not cuffline itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
