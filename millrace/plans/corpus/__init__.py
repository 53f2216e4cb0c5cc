"""Pipelines for plain-text corpora."""
