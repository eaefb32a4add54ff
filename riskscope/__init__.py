"""Build and audit binary risk models on large tables of dated records, with PySpark."""

__version__ = "0.1.0"
