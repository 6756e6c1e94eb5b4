"""Column functions for cell values. All are native Spark expressions; none raises on bad text."""
