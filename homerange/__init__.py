"""Regional mobility analytics on Spark.

Finds and ingests zipped CSV releases of regional movement-distance
data into a typed Parquet lake, selects the long-distance band, drops
noise, enriches rows with country data, keeps a day-partitioned and
country-clustered reporting table up to date, and computes daily and
monthly reports, quality audits and indicator comparisons.

Python code that runs inside Spark tasks (the HTML, ZIP and CSV readers)
is shipped to executors by value, so workers do not need this package
installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
