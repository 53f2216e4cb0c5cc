"""Pipelines for airport reference data."""
