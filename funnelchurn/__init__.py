"""funnelchurn: churn and sales-funnel analytics as Spark DataFrame jobs.

The package is organised by role:

* ``sources``   -- readers with explicit schemas, CSV and workbook scans, versioned table and model snapshots.
* ``functions`` -- column expressions (ratios, percent labels, text normalisation) and scalar
  distribution helpers used to finish statistics from aggregated counts.
* ``operators`` -- DataFrame-to-DataFrame building blocks (cleaning, profiling, funnel, ranking,
  sampling, evaluation, forest, inference, what-if scoring).
* ``plans``     -- whole jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns
  a DataFrame, writing its published tables under the session's checkpoint folder.
* ``streaming`` -- Structured Streaming jobs for leads, deal versions, workbook rows and what-if requests.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run on executors (pandas UDFs, grouped-state and batch functions) travel with
# their code, so executors need not have this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
