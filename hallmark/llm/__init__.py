"""Cleaning, deduplication, search and mixing of text for language-model training data.

Each module holds one operator. Operators take and return DataFrames; text is
always read whole, and every count is taken over all rows.
"""

import sys

from pyspark import cloudpickle

# Python workers get these functions with their tasks, so they need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
