"""Prepare a text corpus for language model training.

The operators run Python on the executors. Their code is pickled by value with each job, so
executors need the third-party dependencies but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
