"""Operators that prepare a text corpus for training language models.

Functions that run in Python tasks are shipped by value, so executors need not install the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
