"""Operators for preparing language-model training data on Spark.

Each module holds one operator over plain DataFrames; ``queries`` applies them to a folder of
tables. Nothing else in the library imports this subpackage. Functions that run in tasks travel
with them, so workers need only numpy, pandas and pyarrow.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
