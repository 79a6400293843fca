"""Cross-sectional stock research on Spark: from raw price files to evaluated, explained models."""

import sys

from pyspark import cloudpickle

# The few NumPy helpers that run inside tasks travel with the task, so executors need no copy of
# this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
