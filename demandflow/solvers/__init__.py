"""NumPy solvers that fit a single series inside a Spark task.

They contain only the linear algebra and iterative algorithms that Spark SQL cannot express. Each
takes the arrays for one series, with dates as days since 1970-01-01, and returns a dict. They are
run by `operators.per_series`.
"""

import sys

from pyspark import cloudpickle

# Serialize the solvers with each task so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
