"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing and search.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value so that executors need NumPy and Arrow but do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
