"""N-gram indexes, request-log statistics and searchable case collections, on PySpark."""

__version__ = "0.1.0"
