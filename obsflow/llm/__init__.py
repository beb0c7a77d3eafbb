"""Operators that prepare a text corpus for language model training.

The rest of the library does not import this package. Each module defines one DataFrame operator, followed
by a predefined query that applies it to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
