"""Predefined queries and jobs over a directory of the standard Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write its outputs
to a scratch folder under ``spark.checkpoint.dir``; call the job directly to keep them.
"""
