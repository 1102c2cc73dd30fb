"""cartlens: market-basket reporting for an online grocery shop, built on Spark.

Every analysis is a function from DataFrames to a DataFrame. The functions only
declare plans; Spark decides how to run them, so the same code serves a laptop
and a large cluster.

Subpackages:

* ``sources``   - table schemas, Parquet and CSV loading.
* ``functions`` - column expressions (weekday and hour labels, size buckets).
* ``operators`` - reusable table operators (cleaning, shares, rankings,
  statistics, pair counting, sketches).
* ``plans``     - the named reports and jobs built from the operators.
* ``streaming`` - incremental versions of reports fed by a stream of order lines.
"""

__version__ = "0.1.0"
