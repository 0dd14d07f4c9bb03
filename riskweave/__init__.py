"""Spark jobs that join a key-value store's customer changes with a stream of risk scores."""

__version__ = "0.1.0"
