"""Operators that turn a raw text corpus into training data for language models.

The rest of the library does not depend on this package. `queries` applies each operator to a
directory of tables. See this package's README.md for a description of the operators.
"""

import sys

from pyspark import cloudpickle

from demandflow import errors

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
