"""Text corpus preparation for language model training: filtering, dedup, mixing and packing.

Operators take documents as a DataFrame with an integer ``doc_id`` column and a ``text`` column.
They select the required columns first, so extra columns cannot cause name collisions. The rest of
the library does not import this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
