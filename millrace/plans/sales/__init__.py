"""Profiling, cleaning, feature encoding and prediction for annual product sales by outlet."""
