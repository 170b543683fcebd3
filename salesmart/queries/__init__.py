"""Entry points that run the library's jobs and reports with the shop's settings on one data directory.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. The data directory is read-only: queries
that write create a new warehouse in the session's shared scratch directory and return the data they wrote.
"""
