"""Operators that prepare text corpora for training language models.

Their Python functions are sent to the executors by value, so the library need
only be installed where the job is started.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
