"""Customer, risk and market analytics for an insurer, written as Spark jobs."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
