"""Text corpus preprocessing for language model training.

The operators clean, filter, deduplicate, search and pack documents. Each takes DataFrames, reads
only the columns it specifies, and leaves intermediate results in shared scratch storage. Nothing
else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
