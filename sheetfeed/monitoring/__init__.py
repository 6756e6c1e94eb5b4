"""Health monitoring for data loads, based on the request log."""
