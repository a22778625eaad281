"""Text corpus preprocessing for language model training.

The operators take DataFrames of documents with the columns `doc_id` and `text`. Nothing else in
the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle these functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
