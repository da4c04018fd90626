"""Text corpus preprocessing for language model training.

Each operator has its own module, and shared utilities are in `support`. Operators that annotate
documents return one row per input row and preserve all input columns, except that an output column
overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
