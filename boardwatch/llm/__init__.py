"""Operators that prepare a corpus for training language models.

Nothing else in the library depends on this package. Its NumPy helpers run inside Spark tasks and
are pickled by value, so the library does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
