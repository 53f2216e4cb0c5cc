"""Pipelines for flight departures and the airport network."""
