"""Operators that prepare text for language-model training.

Nothing else in the library imports this package. Its functions are pickled by value with the tasks
that use them, so executors need the third-party libraries but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
