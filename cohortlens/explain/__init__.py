"""Shapley values for per-student feature attribution and global feature importance.

Explainers add a ``phi`` column: an array with one value per feature, in the model's feature order.
"""
