"""Operations for preparing language-model training data: deduplication, filtering, search, mixing and packing."""

import sys

from pyspark import cloudpickle

# Functions sent to Python workers travel by value, so executors need only numpy and pyarrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
