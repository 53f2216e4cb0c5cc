"""Pipelines that ingest data from databases and document directories."""
