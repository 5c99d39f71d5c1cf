"""Text corpus preparation for LLM training: filtering, deduplication, scanning, tokenization, packing and sharding.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Other columns are preserved, and an output column
overwrites any input column with the same name. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
