"""Sales analytics on Spark: load deal data, apply incremental updates and build reports."""

__version__ = "0.1.0"
