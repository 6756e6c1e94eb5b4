"""Test data builders and pure-Python reference implementations for checking the Spark jobs."""
