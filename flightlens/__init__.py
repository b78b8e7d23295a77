"""Flight-delay analytics on Spark: ingestion, features, predictions, delay causes and propagation."""

__version__ = "0.1.0"
