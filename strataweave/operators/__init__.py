"""Dataset-agnostic DataFrame transformations.

All operators are designed for skewed inputs, where a single key may hold a large share of the rows.
"""
