"""Click prediction, auctions and budget pacing for sponsored listings, on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy helpers used in tasks by value, so executors do not need the package
# installed. Task code imports them by name, since referencing a module serializes all of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
