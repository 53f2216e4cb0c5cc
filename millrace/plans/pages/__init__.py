"""Crawled web pages and evergreen content classifiers."""
