"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Functions of this package that run on executors travel with the job, so the package
# has to be installed on the driver only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
