"""Text corpus preprocessing for language model training.

Each operator takes DataFrames and returns a DataFrame. ``holdback.llm.queries`` applies them to a
directory of Parquet tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
