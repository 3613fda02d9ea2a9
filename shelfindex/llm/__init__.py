"""Text preprocessing for language-model training: filtering, deduplication, decontamination, search and packing.

Nothing else in the library imports this package. Operators read only the columns they reference, so
extra input columns have no effect, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
