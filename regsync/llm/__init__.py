"""Operators that prepare text collections for training language models.

Functions that run inside Spark tasks are shipped by value, so executors need
the listed third-party packages but not this package on their import path.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
