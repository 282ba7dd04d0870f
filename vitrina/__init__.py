"""vitrina: a retail sales warehouse built on Spark.

Loads dimension and fact tables (delimited text, remote tables, keyed upserts and
month-partition replacement), checks them against declared rules, stores them as
partitioned Parquet and builds monthly plan-versus-actual and trailing-sales marts,
a reporting view, serving copies and an audit log, all with the DataFrame API.
"""

__version__ = "0.1.0"
