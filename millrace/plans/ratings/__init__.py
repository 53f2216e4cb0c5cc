"""Movie rating distributions, user histories and train/test splits."""
