"""Operators that prepare text corpora for training language models; see README.md in this folder.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need NumPy and PyArrow installed but not tillbook.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
