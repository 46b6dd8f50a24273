"""Text corpus preparation for LLM training: filtering, scanning, deduplication, mixing and output.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column, and ignore other
columns unless documented otherwise.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
