"""ledgerkit: order desk, stock, customer dimension and allocation jobs on Apache Spark.

Functions that run inside Spark tasks (the Pandas folds) are shipped by
value, so executors need no separate installation of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
