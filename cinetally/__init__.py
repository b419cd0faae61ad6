"""Batch, streaming and serving analytics for movie viewing events, on Spark."""

__version__ = "0.1.0"
