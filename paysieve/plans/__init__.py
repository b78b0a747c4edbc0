"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet``. A query that runs a job writes the job's
output to a new directory under ``spark.checkpoint.dir`` and returns that output.
"""
