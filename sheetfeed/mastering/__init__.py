"""Master data management for vendors and products across the feeds' target tables."""
