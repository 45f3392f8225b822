"""tickerflow: market quote ingestion and analytics on Spark.

Functions that run inside Python workers (pandas UDFs, grouped and stateful
pandas functions) live in this package.  The package is registered to be
pickled by value, so workers run them without having it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
