"""Predefined queries that run the jobs and reports against a data directory.

Each function takes ``(spark, data_dir)`` and returns a DataFrame of scalar columns. Input tables
are stored in the directory as ``<name>.parquet``. Any data a query writes goes to a new folder
under ``spark.checkpoint.dir``.
"""
