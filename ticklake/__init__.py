"""A lakehouse for market quotes, built on PySpark.

Ticks flow from a topic into raw JSON (bronze), cleaned Parquet (silver) and summaries (gold).
Data quality checks, price analytics and models are built on those layers.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy UDFs by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
