"""Operators that turn a raw text corpus into training data.

Each module holds one operator with its own general interface; ``queries``
applies them to the tables of one input folder.  Nothing else in the library
imports this package.
"""

import sys

from pyspark import cloudpickle

# Tasks get this package's code with their functions, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
