"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Functions of this subpackage run on executors. Shipping them by value lets executors
# run them without the package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
