"""Exact and approximate nearest-neighbour search over students."""
