"""A sales data warehouse for an online shop, built from PySpark DataFrame jobs."""

__version__ = "0.1.0"
