"""shopwright: a PySpark engine that turns raw marketplace exports into a clean warehouse.

It profiles raw tables, repairs them (median imputation, out-of-order order milestones,
bad coordinates), builds dimension and fact tables, loads them once or incrementally with
primary- and foreign-key checks, and answers analytics questions over the result.
Everything is expressed with DataFrames, Spark SQL and Structured Streaming.
"""

__version__ = "0.1.0"
