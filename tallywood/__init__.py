"""Profile, clean and model tables of any size with Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few Python functions that run in tasks are serialized with the job.
# Executors need NumPy and PyArrow, but don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
