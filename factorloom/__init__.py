"""Factorloom: build factors, models and weekly portfolios from daily stock bars on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle executor-side helpers by value, so executors need NumPy, pandas and Arrow but do not need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
