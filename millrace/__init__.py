"""Ingestion, analytics and model training jobs for raw files, built on PySpark."""

__version__ = "0.1.0"
