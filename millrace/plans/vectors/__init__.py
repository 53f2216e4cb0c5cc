"""Labelled sparse vectors and embeddings."""
