"""Text corpus preprocessing for language model training.

The operators take and return DataFrames, and ``queries`` applies them to stored tables. Nothing
else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
