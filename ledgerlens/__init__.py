"""Exchange analytics on Spark.

Operators in :mod:`ledgerlens.operators` take DataFrames and return lazy
DataFrames; jobs in :mod:`ledgerlens.plans` read a folder of source tables,
compose the operators and, where a job publishes tables, write them.
"""

__version__ = "0.1.0"
