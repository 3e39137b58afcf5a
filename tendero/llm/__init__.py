"""Operators that prepare web text for training language models.

Each module holds one operator with its own interface; ``queries`` applies
them to the tables of a folder.  Nothing else in the library imports this
subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions of this subpackage travel to the executors by value, so they need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
