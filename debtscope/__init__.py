"""debtscope: clean, reshape, validate and analyse country x indicator x year panels on Spark.

The library is a set of functions from DataFrames to DataFrames. ``sources`` reads and writes
tables, ``functions`` holds column expressions, ``operators`` the general building blocks
(unpivot, grouped measures, top-k, shares, running totals, key checks, ...), ``plans`` the named
analyses, loads and dashboard computations, and ``streaming`` the incremental jobs.
"""

__version__ = "0.1.0"
