"""Feature engineering, models and model evaluation.

Examples are rows with an integer ``label`` and an array of doubles in ``features``.
"""
