"""Named queries: functions that take a SparkSession and an input directory and return a DataFrame.

Queries that persist data write to a scratch lake under ``spark.checkpoint.dir`` and read the result
back. To maintain a persistent lake, use `ticklake.jobs` and `ticklake.streaming` directly.
"""
