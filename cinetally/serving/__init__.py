"""Serving layer: result tables stored in Parquet and, optionally, in a SQL database."""
