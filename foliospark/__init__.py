"""Spark jobs for a mutual-fund distributor, from raw feeds to marts, answers and reports."""

import sys

from pyspark import cloudpickle

# Pickle the Arrow functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
