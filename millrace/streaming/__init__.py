"""Structured Streaming helpers: spool directory sources, and sinks for rolling files, keyed totals and event logs."""
