"""Operators that prepare text corpora for language-model training.

Functions that run inside Python tasks are shipped with the job by value, so
executors need the third-party packages but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
