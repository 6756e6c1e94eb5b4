"""Skew-resistant DataFrame operators. None processes all rows of a key in a single task."""
