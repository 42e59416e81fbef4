"""Early-warning analytics for student cohorts on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle by value so that the NumPy helpers used on executors are serialized with
# each task. The package then only has to be installed on the submitting machine.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
