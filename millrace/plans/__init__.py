"""End-to-end pipelines, one package per domain. The packages share a layout:

- topic-specific modules implement the logic as DataFrame transformations;
- ``queries`` applies them to the Parquet tables in a data directory, as functions of ``(spark, data_dir)``;
- ``jobs`` applies them to raw files and writes the results; these are the CLI commands;
- ``sql`` defines the DuckDB reference SQL that the tests compare the queries against.
"""
