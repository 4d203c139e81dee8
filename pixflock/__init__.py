"""Feature extraction, clustering, evaluation and browsing for large image collections with PySpark."""

__version__ = "0.1.0"
