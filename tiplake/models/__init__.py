"""Boosted-tree tip models: training, early stopping, scoring,
evaluation, importance and promotion."""
