"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing.

Every operator selects the columns it needs before adding its own, so extra input columns cannot
cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value with each job, so executors need only the third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
