"""Spark jobs for failure detection on labelled pump telemetry.

``plans`` and ``streaming`` contain the jobs, ``operators`` their DataFrame transformations, ``functions`` the
shared SQL expressions, and ``sources`` all storage I/O.
"""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
