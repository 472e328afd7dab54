"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing and search.

Document operators require the columns `doc_id` (an integer) and `text`. Operators that add columns to their input pass
other columns through unchanged, but overwrite any that share a name with an output column. Operators with their own
output schema ignore extra columns. Texts are never truncated, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
