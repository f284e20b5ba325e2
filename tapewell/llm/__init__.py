"""Operators that turn raw text into training data. Nothing else in the library depends on them."""

import sys

from pyspark import cloudpickle

# Pickle the executor-side helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
